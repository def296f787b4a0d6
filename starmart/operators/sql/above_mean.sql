SELECT criatura_id, nombre, total_estadisticas FROM accepted_entities
WHERE CAST(total_estadisticas AS HUGEINT) * (SELECT count(*) FROM accepted_entities)
      > (SELECT sum(CAST(total_estadisticas AS HUGEINT)) FROM accepted_entities)
ORDER BY total_estadisticas DESC, nombre, criatura_id
