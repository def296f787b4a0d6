SELECT
  count(*) FILTER (WHERE hp IS NOT NULL AND NOT regexp_full_match(hp, '[0-9]+')) AS hp_no_numerico,
  count(*) FILTER (WHERE attack IS NOT NULL AND NOT regexp_full_match(attack, '[0-9]+')) AS ataque_no_numerico,
  count(*) FILTER (WHERE defense IS NOT NULL AND NOT regexp_full_match(defense, '[0-9]+')) AS defensa_no_numerico,
  count(*) FILTER (WHERE base_stat_total IS NOT NULL AND NOT regexp_full_match(base_stat_total, '[0-9]+'))
    AS total_no_numerico
FROM dex_stage
