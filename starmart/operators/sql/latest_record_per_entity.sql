SELECT numero_dex, nombre, criatura_id AS raw_id, fecha_carga, tipo_1, total_estadisticas FROM (
  SELECT *, row_number() OVER (PARTITION BY numero_dex, nombre
                               ORDER BY fecha_carga DESC NULLS LAST, criatura_id DESC) AS rn
  FROM accepted_entities)
WHERE rn = 1
