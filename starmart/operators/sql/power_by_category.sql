SELECT nombre_tipo, count(*) AS total_criaturas, MEAN2(total_estadisticas) AS media_total_estadisticas,
  MEAN2(ataque) AS media_ataque, MEAN2(defensa) AS media_defensa, MEAN2(velocidad) AS media_velocidad
FROM type_roles GROUP BY nombre_tipo ORDER BY media_total_estadisticas DESC
