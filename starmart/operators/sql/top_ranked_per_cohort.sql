SELECT c.nombre_generacion, r.criatura_id, r.nombre, r.total_estadisticas, r.ranking_en_generacion FROM (
  SELECT criatura_id, nombre, generacion_id, total_estadisticas,
    CAST(rank() OVER (PARTITION BY generacion_id ORDER BY total_estadisticas DESC) AS INTEGER)
      AS ranking_en_generacion
  FROM accepted_entities) r JOIN cohorts c ON r.generacion_id = c.generacion_id
WHERE r.ranking_en_generacion <= 5
ORDER BY c.nombre_generacion, r.ranking_en_generacion, r.nombre
