, loaded AS (
  SELECT date_trunc('month', fecha_carga)::DATE AS mes, unnest([
    {'m': 'hp', 'v': hp::DOUBLE}, {'m': 'ataque', 'v': ataque::DOUBLE}, {'m': 'defensa', 'v': defensa::DOUBLE},
    {'m': 'ataque_especial', 'v': ataque_especial::DOUBLE}, {'m': 'defensa_especial', 'v': defensa_especial::DOUBLE},
    {'m': 'velocidad', 'v': velocidad::DOUBLE}, {'m': 'total_estadisticas', 'v': total_estadisticas::DOUBLE},
    {'m': 'altura_m', 'v': altura_m::DOUBLE}, {'m': 'peso_kg', 'v': peso_kg::DOUBLE}], recursive := true)
  FROM accepted_entities WHERE fecha_carga IS NOT NULL
), months AS (SELECT DISTINCT mes FROM loaded
), sides AS (
  SELECT months.mes, m, v, count(*) FILTER (loaded.mes = months.mes) AS a, count(*) FILTER (loaded.mes < months.mes) AS b
  FROM loaded JOIN months ON loaded.mes <= months.mes WHERE v IS NOT NULL GROUP BY ALL
), upto AS (
  SELECT mes, m, sum(a) OVER w AS a, sum(b) OVER w AS b, sum(a) OVER (PARTITION BY mes, m) AS all_a, sum(b) OVER (PARTITION BY mes, m) AS all_b
  FROM sides WINDOW w AS (PARTITION BY mes, m ORDER BY v)
)
SELECT mes, m, all_a, all_b, max(abs(a / all_a - b / all_b)) FROM upto WHERE all_a > 0 AND all_b > 0 GROUP BY ALL
