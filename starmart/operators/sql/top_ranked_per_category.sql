SELECT nombre_tipo, criatura_id, nombre, total_estadisticas, ranking_en_tipo FROM (
  SELECT nombre_tipo, criatura_id, nombre, total_estadisticas,
    CAST(rank() OVER (PARTITION BY nombre_tipo ORDER BY total_estadisticas DESC) AS INTEGER) AS ranking_en_tipo
  FROM (SELECT DISTINCT criatura_id, nombre, nombre_tipo, total_estadisticas FROM type_roles))
WHERE ranking_en_tipo <= 5
