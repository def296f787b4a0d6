SELECT count(*) AS total_criaturas, MEAN2(hp) AS media_hp, MEAN2(ataque) AS media_ataque,
  MEAN2(defensa) AS media_defensa, MEAN2(velocidad) AS media_velocidad,
  MEAN2(total_estadisticas) AS media_total_estadisticas
FROM accepted_entities
