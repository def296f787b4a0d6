SELECT generacion_id, nombre_nivel, n AS total_criaturas,
  SHARE2(n, sum(n) OVER (PARTITION BY generacion_id)) AS porcentaje
FROM (SELECT generacion_id, nombre_nivel, count(*) AS n FROM accepted_entities GROUP BY 1, 2)
