, spellings AS (
  SELECT 'tipo' AS clase, nombre_tipo AS grafia, count(DISTINCT criatura_id) AS n FROM type_roles GROUP BY ALL
  UNION ALL
  SELECT 'habilidad', nombre_habilidad, count(*) FROM entity_tags GROUP BY ALL
)
SELECT clase, grafia, n, first_value(grafia) OVER (
  PARTITION BY clase, lower(regexp_replace(grafia, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) ORDER BY n DESC, grafia)
FROM spellings
