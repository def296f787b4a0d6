SELECT generacion_id,
  CASE WHEN es_legendario THEN 'Legendario' WHEN es_mitico THEN 'Mitico' WHEN es_bebe THEN 'Bebe'
       ELSE 'Normal' END AS categoria_criatura,
  count(*) AS total_criaturas, MEAN2(total_estadisticas) AS media_total_estadisticas,
  max(total_estadisticas) AS max_total_estadisticas
FROM accepted_entities GROUP BY 1, 2
