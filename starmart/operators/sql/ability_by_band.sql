, counts AS (
  SELECT nombre_habilidad, nombre_nivel, count(*) AS n
  FROM entity_tags JOIN accepted_entities USING (criatura_id) GROUP BY ALL
)
SELECT nombre_habilidad, nombre_nivel, n, SHARE2(n, sum(n) OVER (PARTITION BY nombre_habilidad)) FROM counts
