SELECT e.criatura_id, e.generacion_id, e.nombre, e.total_estadisticas
FROM accepted_entities e JOIN (
  SELECT generacion_id, count(*) AS n, sum(CAST(total_estadisticas AS HUGEINT)) AS s
  FROM accepted_entities GROUP BY generacion_id) g ON e.generacion_id = g.generacion_id
WHERE CAST(e.total_estadisticas AS HUGEINT) * g.n > g.s
