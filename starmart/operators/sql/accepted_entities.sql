-- Shared definitions: the generation dimension, typed staging with its
-- verdict, the accepted entities and their ability rows.
cohorts AS (
  SELECT CAST(generacion_id AS INTEGER) AS generacion_id, nombre_generacion, region_principal
  FROM generation_seed
  WHERE generacion_id BETWEEN 1 AND 9
    AND length(nombre_generacion) <= 30 AND length(region_principal) <= 50
),
cleaned AS (
  SELECT raw_id, fecha_carga,
    NULLIF(trim(dex_number, ' '), '') AS s_dex, NULLIF(trim(name, ' '), '') AS s_name,
    NULLIF(trim(type_1, ' '), '') AS s_type_1, NULLIF(trim(type_2, ' '), '') AS s_type_2,
    NULLIF(trim(hp, ' '), '') AS s_hp, NULLIF(trim(attack, ' '), '') AS s_attack,
    NULLIF(trim(defense, ' '), '') AS s_defense, NULLIF(trim(sp_attack, ' '), '') AS s_sp_attack,
    NULLIF(trim(sp_defense, ' '), '') AS s_sp_defense, NULLIF(trim(speed, ' '), '') AS s_speed,
    NULLIF(trim(base_stat_total, ' '), '') AS s_total, NULLIF(trim(height_m, ' '), '') AS s_height,
    NULLIF(trim(weight_kg, ' '), '') AS s_weight, NULLIF(trim(generation, ' '), '') AS s_gen,
    NULLIF(trim(is_legendary, ' '), '') AS s_leg, NULLIF(trim(is_mythical, ' '), '') AS s_myth,
    NULLIF(trim(is_baby, ' '), '') AS s_baby, NULLIF(trim(hidden_ability, ' '), '') AS s_hidden,
    NULLIF(trim(color, ' '), '') AS s_color, NULLIF(trim(shape, ' '), '') AS s_shape,
    NULLIF(trim(egg_groups, ' '), '') AS s_egg, NULLIF(trim(habitat, ' '), '') AS s_habitat,
    NULLIF(trim(growth_rate, ' '), '') AS s_growth, NULLIF(trim(genus, ' '), '') AS s_genus,
    NULLIF(trim(flavor_text, ' '), '') AS s_flavor, NULLIF(trim(sprite_url, ' '), '') AS s_sprite,
    NULLIF(trim(evolution_chain_id, ' '), '') AS s_chain,
    list_filter(list_transform(string_split(coalesce(abilities, ''), '|'), lambda x: trim(x, ' ')),
                lambda x: x <> '') AS habilidades
  FROM dex_stage
),
typed_rows AS (
  SELECT c.*,
    CASE WHEN regexp_full_match(s_dex, '-?[0-9]+') THEN TRY_CAST(s_dex AS INTEGER) END AS numero_dex,
    CASE WHEN regexp_full_match(s_hp, '-?[0-9]+') THEN TRY_CAST(s_hp AS INTEGER) END AS hp,
    CASE WHEN regexp_full_match(s_attack, '-?[0-9]+') THEN TRY_CAST(s_attack AS INTEGER) END AS ataque,
    CASE WHEN regexp_full_match(s_defense, '-?[0-9]+') THEN TRY_CAST(s_defense AS INTEGER) END AS defensa,
    CASE WHEN regexp_full_match(s_sp_attack, '-?[0-9]+') THEN TRY_CAST(s_sp_attack AS INTEGER) END AS ataque_especial,
    CASE WHEN regexp_full_match(s_sp_defense, '-?[0-9]+') THEN TRY_CAST(s_sp_defense AS INTEGER) END AS defensa_especial,
    CASE WHEN regexp_full_match(s_speed, '-?[0-9]+') THEN TRY_CAST(s_speed AS INTEGER) END AS velocidad,
    CASE WHEN regexp_full_match(s_total, '-?[0-9]+') THEN TRY_CAST(s_total AS INTEGER) END AS total_estadisticas,
    CASE WHEN regexp_full_match(s_height, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(s_height AS DECIMAL(6,2)) END AS altura_m,
    CASE WHEN regexp_full_match(s_weight, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(s_weight AS DECIMAL(8,2)) END AS peso_kg,
    CASE WHEN regexp_full_match(s_gen, '-?[0-9]+') THEN TRY_CAST(s_gen AS INTEGER) END AS generacion_id,
    CASE WHEN s_leg IS NULL THEN false WHEN lower(s_leg) IN ('t', 'true', 'y', 'yes', '1') THEN true
         WHEN lower(s_leg) IN ('f', 'false', 'n', 'no', '0') THEN false END AS es_legendario,
    CASE WHEN s_myth IS NULL THEN false WHEN lower(s_myth) IN ('t', 'true', 'y', 'yes', '1') THEN true
         WHEN lower(s_myth) IN ('f', 'false', 'n', 'no', '0') THEN false END AS es_mitico,
    CASE WHEN s_baby IS NULL THEN false WHEN lower(s_baby) IN ('t', 'true', 'y', 'yes', '1') THEN true
         WHEN lower(s_baby) IN ('f', 'false', 'n', 'no', '0') THEN false END AS es_bebe
  FROM cleaned c
),
verdicts AS (
  SELECT t.*, COALESCE(
        numero_dex > 0
    AND s_name IS NOT NULL AND length(s_name) <= 120
    AND s_type_1 IS NOT NULL AND length(s_type_1) <= 50
    AND (s_type_2 IS NULL OR length(s_type_2) <= 50)
    AND hp > 0 AND total_estadisticas > 0
    AND ataque >= 0 AND defensa >= 0 AND ataque_especial >= 0 AND defensa_especial >= 0 AND velocidad >= 0
    AND (s_height IS NULL OR altura_m >= 0) AND (s_weight IS NULL OR peso_kg >= 0)
    AND generacion_id IN (SELECT generacion_id FROM cohorts)
    AND es_legendario IS NOT NULL AND es_mitico IS NOT NULL AND es_bebe IS NOT NULL
    AND (s_color IS NULL OR length(s_color) <= 50) AND (s_shape IS NULL OR length(s_shape) <= 80)
    AND (s_egg IS NULL OR length(s_egg) <= 200) AND (s_habitat IS NULL OR length(s_habitat) <= 80)
    AND (s_growth IS NULL OR length(s_growth) <= 80) AND (s_genus IS NULL OR length(s_genus) <= 120)
    AND len(list_filter(habilidades, lambda x: length(x) > 120)) = 0
    AND (s_hidden IS NULL OR length(s_hidden) <= 120), false) AS aceptada
  FROM typed_rows t
),
accepted_entities AS (
  SELECT raw_id AS criatura_id, numero_dex, s_name AS nombre, s_type_1 AS tipo_1, s_type_2 AS tipo_2,
    generacion_id,
    CASE WHEN total_estadisticas BETWEEN 0 AND 330 THEN 'Bajo'
         WHEN total_estadisticas BETWEEN 331 AND 450 THEN 'Medio'
         WHEN total_estadisticas BETWEEN 451 AND 580 THEN 'Alto'
         WHEN total_estadisticas BETWEEN 581 AND 2147483647 THEN 'Muy alto' END AS nombre_nivel,
    hp, ataque, defensa, ataque_especial, defensa_especial, velocidad, total_estadisticas, altura_m, peso_kg,
    es_legendario, es_mitico, es_bebe, habilidades, s_hidden AS oculta, s_chain AS cadena_evolutiva,
    fecha_carga, s_color, s_shape, s_egg, s_habitat, s_growth, s_genus, s_flavor, s_sprite
  FROM verdicts WHERE aceptada
),
entity_tags AS (
  SELECT criatura_id, n AS nombre_habilidad, false AS es_oculta, generacion_id, total_estadisticas
  FROM (SELECT criatura_id, generacion_id, total_estadisticas, unnest(list_distinct(habilidades)) AS n
        FROM accepted_entities)
  UNION ALL
  SELECT criatura_id, oculta, true, generacion_id, total_estadisticas
  FROM accepted_entities
  WHERE oculta IS NOT NULL AND NOT list_contains(habilidades, oculta)
),
type_roles AS (
  SELECT criatura_id, nombre, generacion_id, tipo_1 AS nombre_tipo, total_estadisticas, ataque, defensa, velocidad
  FROM accepted_entities
  UNION ALL
  SELECT criatura_id, nombre, generacion_id, tipo_2, total_estadisticas, ataque, defensa, velocidad
  FROM accepted_entities WHERE tipo_2 IS NOT NULL
)
