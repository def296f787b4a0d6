SELECT 'carga.stg_criatura_raw' AS tabla, 'raw_id' AS columnas, CAST(raw_id AS VARCHAR) AS valor,
  count(*) AS repeticiones
FROM dex_stage WHERE raw_id IS NOT NULL GROUP BY raw_id HAVING count(*) > 1
UNION ALL
SELECT 'modelo.dim_generacion', 'nombre_generacion', nombre_generacion, count(*)
FROM cohorts GROUP BY nombre_generacion HAVING count(*) > 1
