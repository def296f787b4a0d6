SELECT CAST(fecha_carga AS DATE) AS dia_carga, CAST(year(fecha_carga) AS INTEGER) AS anio_carga,
  count(*) AS registros_cargados
FROM dex_stage GROUP BY 1, 2 ORDER BY 1 NULLS LAST
