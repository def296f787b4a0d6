SELECT x.nombre_habilidad AS habilidad_a, y.nombre_habilidad AS habilidad_b, count(*) AS total_criaturas
FROM entity_tags x JOIN entity_tags y
  ON x.criatura_id = y.criatura_id AND x.nombre_habilidad < y.nombre_habilidad
GROUP BY 1, 2
