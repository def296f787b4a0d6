SELECT criatura_id, criatura_id AS raw_id_origen, numero_dex, nombre, es_legendario, es_mitico, es_bebe,
  s_color AS color, s_shape AS forma, s_egg AS grupo_huevo, s_habitat AS habitat, s_growth AS ritmo_crecimiento,
  s_genus AS genero, s_flavor AS texto_descriptivo, s_sprite AS url_sprite
FROM accepted_entities
