SELECT c.nombre_generacion, g.n AS total_generacion,
  SHARE2(g.n, (SELECT count(*) FROM accepted_entities)) AS porcentaje_sobre_total
FROM (SELECT generacion_id, count(*) AS n FROM accepted_entities GROUP BY generacion_id) g
JOIN cohorts c ON g.generacion_id = c.generacion_id
ORDER BY porcentaje_sobre_total DESC
