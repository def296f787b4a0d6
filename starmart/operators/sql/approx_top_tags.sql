SELECT nombre_habilidad, CAST(count(*) AS DOUBLE) AS total_aprox FROM entity_tags
GROUP BY nombre_habilidad HAVING count(*) * 100 >= (SELECT count(*) FROM entity_tags)
