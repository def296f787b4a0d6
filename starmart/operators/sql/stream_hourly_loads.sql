SELECT date_trunc('hour', fecha_carga) AS ventana_inicio, count(*) AS filas
FROM dex_stage WHERE fecha_carga IS NOT NULL GROUP BY 1
