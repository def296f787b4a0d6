SELECT CAST('Dragon' AS VARCHAR) AS nombre_tipo, count(*) AS total_criaturas, MEAN2(hp) AS media_hp,
  MEAN2(ataque) AS media_ataque, MEAN2(defensa) AS media_defensa,
  MEAN2(total_estadisticas) AS media_total_estadisticas, max(total_estadisticas) AS max_total_estadisticas
FROM accepted_entities WHERE lower(tipo_1) = lower('Dragon') OR lower(tipo_2) = lower('Dragon')
