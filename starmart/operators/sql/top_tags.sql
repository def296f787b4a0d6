SELECT nombre_habilidad, count(*) AS total_criaturas_con_habilidad FROM entity_tags
GROUP BY nombre_habilidad ORDER BY total_criaturas_con_habilidad DESC, nombre_habilidad LIMIT 20
