SELECT 'dex_stage' AS tabla, CAST(raw_id AS VARCHAR) AS fila, columna FROM (
  SELECT raw_id, unnest([
    CASE WHEN length(s_name) > 120 THEN 'name' END, CASE WHEN length(s_type_1) > 50 THEN 'type_1' END,
    CASE WHEN length(s_type_2) > 50 THEN 'type_2' END, CASE WHEN length(s_color) > 50 THEN 'color' END,
    CASE WHEN length(s_shape) > 80 THEN 'shape' END, CASE WHEN length(s_egg) > 200 THEN 'egg_groups' END,
    CASE WHEN length(s_habitat) > 80 THEN 'habitat' END, CASE WHEN length(s_growth) > 80 THEN 'growth_rate' END,
    CASE WHEN length(s_genus) > 120 THEN 'genus' END,
    CASE WHEN len(list_filter(habilidades, lambda x: length(x) > 120)) > 0 THEN 'abilities' END,
    CASE WHEN length(s_hidden) > 120 THEN 'hidden_ability' END,
    CASE WHEN regexp_full_match(s_height, '-?[0-9]+(\.[0-9]+)?') AND altura_m IS NULL THEN 'height_m' END,
    CASE WHEN regexp_full_match(s_weight, '-?[0-9]+(\.[0-9]+)?') AND peso_kg IS NULL THEN 'weight_kg' END
  ]) AS columna
  FROM typed_rows)
WHERE columna IS NOT NULL
UNION ALL
SELECT 'generation_seed', CAST(generacion_id AS VARCHAR), columna FROM (
  SELECT generacion_id, unnest([
    CASE WHEN length(nombre_generacion) > 30 THEN 'nombre_generacion' END,
    CASE WHEN length(region_principal) > 50 THEN 'region_principal' END]) AS columna
  FROM generation_seed)
WHERE columna IS NOT NULL
