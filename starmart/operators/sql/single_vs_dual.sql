SELECT CASE WHEN tipo_2 IS NULL THEN 'Un solo tipo' ELSE 'Doble tipo' END AS clase_tipo,
  count(*) AS total_criaturas, MEAN2(total_estadisticas) AS media_total_estadisticas,
  MEAN2(velocidad) AS media_velocidad
FROM accepted_entities GROUP BY 1
