SELECT criatura_id, nombre, total_estadisticas, s AS suma_estadisticas, total_estadisticas - s AS diferencia
FROM (SELECT *, CAST(hp AS BIGINT) + ataque + defensa + ataque_especial + defensa_especial + velocidad AS s
      FROM accepted_entities)
WHERE s <> total_estadisticas
