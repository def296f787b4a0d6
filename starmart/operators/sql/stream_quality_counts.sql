SELECT count(*) AS filas,
  count(*) FILTER (WHERE name IS NULL OR trim(name, ' ') = '') AS nulos_nombre,
  count(*) FILTER (WHERE type_1 IS NULL OR trim(type_1, ' ') = '') AS nulos_tipo_1,
  count(*) FILTER (WHERE generation IS NULL OR trim(generation, ' ') = '') AS nulos_generacion,
  count(*) FILTER (WHERE hp IS NOT NULL AND NOT regexp_full_match(hp, '[0-9]+')) AS hp_no_numerico,
  count(*) FILTER (WHERE base_stat_total IS NOT NULL AND NOT regexp_full_match(base_stat_total, '[0-9]+'))
    AS total_no_numerico
FROM dex_stage
