SELECT criatura_id, total_estadisticas, nombre_nivel FROM accepted_entities
