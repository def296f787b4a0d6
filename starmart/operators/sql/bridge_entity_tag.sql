SELECT criatura_id, nombre_habilidad, es_oculta FROM entity_tags
