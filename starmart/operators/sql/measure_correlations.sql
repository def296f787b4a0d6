, measures AS (
  SELECT criatura_id, unnest([
    {'i': 1, 'm': 'hp', 'v': hp::DOUBLE}, {'i': 2, 'm': 'ataque', 'v': ataque::DOUBLE}, {'i': 3, 'm': 'defensa', 'v': defensa::DOUBLE},
    {'i': 4, 'm': 'ataque_especial', 'v': ataque_especial::DOUBLE}, {'i': 5, 'm': 'defensa_especial', 'v': defensa_especial::DOUBLE},
    {'i': 6, 'm': 'velocidad', 'v': velocidad::DOUBLE}, {'i': 7, 'm': 'total_estadisticas', 'v': total_estadisticas::DOUBLE},
    {'i': 8, 'm': 'altura_m', 'v': altura_m::DOUBLE}, {'i': 9, 'm': 'peso_kg', 'v': peso_kg::DOUBLE}], recursive := true)
  FROM accepted_entities
)
SELECT a.m, b.m, count(*) FILTER (a.v IS NOT NULL AND b.v IS NOT NULL),
  CASE WHEN stddev_pop(a.v) FILTER (b.v IS NOT NULL) > 0 AND stddev_pop(b.v) FILTER (a.v IS NOT NULL) > 0 THEN corr(a.v, b.v) END
FROM measures a JOIN measures b ON a.criatura_id = b.criatura_id AND a.i < b.i
GROUP BY a.i, a.m, b.i, b.m
