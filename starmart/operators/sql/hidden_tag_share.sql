SELECT nombre_habilidad, count(*) AS total_criaturas, count(*) FILTER (WHERE es_oculta) AS ocultas,
  SHARE2(count(*) FILTER (WHERE es_oculta), count(*)) AS porcentaje_oculta
FROM entity_tags GROUP BY nombre_habilidad
