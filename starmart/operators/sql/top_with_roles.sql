SELECT criatura_id, nombre, tipo_1 AS tipo_principal, COALESCE(tipo_2, 'Sin segundo tipo') AS tipo_secundario,
  total_estadisticas
FROM accepted_entities ORDER BY total_estadisticas DESC, nombre, criatura_id LIMIT 50
