SELECT generacion_id, nombre_tipo, count(*) AS total_criaturas, MEAN2(total_estadisticas) AS media_total_estadisticas
FROM type_roles GROUP BY generacion_id, nombre_tipo
