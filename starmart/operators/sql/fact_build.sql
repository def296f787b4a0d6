SELECT criatura_id, tipo_1, tipo_2, generacion_id, nombre_nivel, hp, ataque, defensa, ataque_especial,
  defensa_especial, velocidad, total_estadisticas, altura_m, peso_kg
FROM accepted_entities
