SELECT nombre_tipo, total_criaturas, media_total_estadisticas,
  CAST(rank() OVER (ORDER BY media_total_estadisticas DESC) AS INTEGER) AS ranking_tipo
FROM (SELECT nombre_tipo, count(*) AS total_criaturas, MEAN2(total_estadisticas) AS media_total_estadisticas
      FROM type_roles GROUP BY nombre_tipo)
ORDER BY ranking_tipo
