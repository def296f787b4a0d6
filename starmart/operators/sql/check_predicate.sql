SELECT 'typed' AS tabla, CAST(raw_id AS VARCHAR) AS fila, regla FROM (
  SELECT raw_id, unnest([
    CASE WHEN numero_dex <= 0 THEN 'numero_dex' END, CASE WHEN hp <= 0 THEN 'hp' END,
    CASE WHEN ataque < 0 THEN 'ataque' END, CASE WHEN defensa < 0 THEN 'defensa' END,
    CASE WHEN ataque_especial < 0 THEN 'ataque_especial' END,
    CASE WHEN defensa_especial < 0 THEN 'defensa_especial' END,
    CASE WHEN velocidad < 0 THEN 'velocidad' END, CASE WHEN total_estadisticas <= 0 THEN 'total_estadisticas' END,
    CASE WHEN altura_m < 0 THEN 'altura_m' END, CASE WHEN peso_kg < 0 THEN 'peso_kg' END,
    CASE WHEN NOT (generacion_id BETWEEN 1 AND 9) THEN 'generacion_id' END]) AS regla
  FROM typed_rows)
WHERE regla IS NOT NULL
UNION ALL
SELECT 'generation_seed', CAST(generacion_id AS VARCHAR), 'generacion_id' FROM generation_seed
WHERE NOT (generacion_id BETWEEN 1 AND 9)
