SELECT generacion_id, CAST(date_trunc('month', fecha_carga) AS DATE) AS mes_carga, count(*) AS total_criaturas,
  MEAN2(total_estadisticas) AS media_total_estadisticas
FROM accepted_entities GROUP BY 1, 2
