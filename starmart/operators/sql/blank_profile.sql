SELECT
  count(*) FILTER (WHERE name IS NULL OR trim(name, ' ') = '') AS nulos_nombre,
  count(*) FILTER (WHERE type_1 IS NULL OR trim(type_1, ' ') = '') AS nulos_tipo_1,
  count(*) FILTER (WHERE type_2 IS NULL OR trim(type_2, ' ') = '') AS nulos_tipo_2_no_error,
  count(*) FILTER (WHERE generation IS NULL OR trim(generation, ' ') = '') AS nulos_generacion,
  count(*) FILTER (WHERE base_stat_total IS NULL OR trim(base_stat_total, ' ') = '') AS nulos_total_estadisticas
FROM dex_stage
