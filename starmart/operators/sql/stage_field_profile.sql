SELECT 'dex_number' AS columna,
  count(*) FILTER (WHERE dex_number IS NULL) AS nulos,
  count(*) FILTER (WHERE dex_number IS NOT NULL AND trim(dex_number, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(dex_number, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(dex_number, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'name' AS columna,
  count(*) FILTER (WHERE name IS NULL) AS nulos,
  count(*) FILTER (WHERE name IS NOT NULL AND trim(name, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(name, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(name, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'type_1' AS columna,
  count(*) FILTER (WHERE type_1 IS NULL) AS nulos,
  count(*) FILTER (WHERE type_1 IS NOT NULL AND trim(type_1, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(type_1, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(type_1, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'type_2' AS columna,
  count(*) FILTER (WHERE type_2 IS NULL) AS nulos,
  count(*) FILTER (WHERE type_2 IS NOT NULL AND trim(type_2, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(type_2, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(type_2, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'hp' AS columna,
  count(*) FILTER (WHERE hp IS NULL) AS nulos,
  count(*) FILTER (WHERE hp IS NOT NULL AND trim(hp, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(hp, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(hp, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'attack' AS columna,
  count(*) FILTER (WHERE attack IS NULL) AS nulos,
  count(*) FILTER (WHERE attack IS NOT NULL AND trim(attack, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(attack, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(attack, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'defense' AS columna,
  count(*) FILTER (WHERE defense IS NULL) AS nulos,
  count(*) FILTER (WHERE defense IS NOT NULL AND trim(defense, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(defense, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(defense, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'sp_attack' AS columna,
  count(*) FILTER (WHERE sp_attack IS NULL) AS nulos,
  count(*) FILTER (WHERE sp_attack IS NOT NULL AND trim(sp_attack, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(sp_attack, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(sp_attack, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'sp_defense' AS columna,
  count(*) FILTER (WHERE sp_defense IS NULL) AS nulos,
  count(*) FILTER (WHERE sp_defense IS NOT NULL AND trim(sp_defense, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(sp_defense, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(sp_defense, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'speed' AS columna,
  count(*) FILTER (WHERE speed IS NULL) AS nulos,
  count(*) FILTER (WHERE speed IS NOT NULL AND trim(speed, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(speed, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(speed, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'base_stat_total' AS columna,
  count(*) FILTER (WHERE base_stat_total IS NULL) AS nulos,
  count(*) FILTER (WHERE base_stat_total IS NOT NULL AND trim(base_stat_total, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(base_stat_total, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(base_stat_total, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'height_m' AS columna,
  count(*) FILTER (WHERE height_m IS NULL) AS nulos,
  count(*) FILTER (WHERE height_m IS NOT NULL AND trim(height_m, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(height_m, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(height_m, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'weight_kg' AS columna,
  count(*) FILTER (WHERE weight_kg IS NULL) AS nulos,
  count(*) FILTER (WHERE weight_kg IS NOT NULL AND trim(weight_kg, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(weight_kg, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(weight_kg, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'base_experience' AS columna,
  count(*) FILTER (WHERE base_experience IS NULL) AS nulos,
  count(*) FILTER (WHERE base_experience IS NOT NULL AND trim(base_experience, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(base_experience, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(base_experience, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'abilities' AS columna,
  count(*) FILTER (WHERE abilities IS NULL) AS nulos,
  count(*) FILTER (WHERE abilities IS NOT NULL AND trim(abilities, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(abilities, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(abilities, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'hidden_ability' AS columna,
  count(*) FILTER (WHERE hidden_ability IS NULL) AS nulos,
  count(*) FILTER (WHERE hidden_ability IS NOT NULL AND trim(hidden_ability, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(hidden_ability, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(hidden_ability, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'generation' AS columna,
  count(*) FILTER (WHERE generation IS NULL) AS nulos,
  count(*) FILTER (WHERE generation IS NOT NULL AND trim(generation, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(generation, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(generation, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'is_legendary' AS columna,
  count(*) FILTER (WHERE is_legendary IS NULL) AS nulos,
  count(*) FILTER (WHERE is_legendary IS NOT NULL AND trim(is_legendary, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(is_legendary, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(is_legendary, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'is_mythical' AS columna,
  count(*) FILTER (WHERE is_mythical IS NULL) AS nulos,
  count(*) FILTER (WHERE is_mythical IS NOT NULL AND trim(is_mythical, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(is_mythical, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(is_mythical, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'is_baby' AS columna,
  count(*) FILTER (WHERE is_baby IS NULL) AS nulos,
  count(*) FILTER (WHERE is_baby IS NOT NULL AND trim(is_baby, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(is_baby, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(is_baby, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'color' AS columna,
  count(*) FILTER (WHERE color IS NULL) AS nulos,
  count(*) FILTER (WHERE color IS NOT NULL AND trim(color, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(color, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(color, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'shape' AS columna,
  count(*) FILTER (WHERE shape IS NULL) AS nulos,
  count(*) FILTER (WHERE shape IS NOT NULL AND trim(shape, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(shape, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(shape, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'egg_groups' AS columna,
  count(*) FILTER (WHERE egg_groups IS NULL) AS nulos,
  count(*) FILTER (WHERE egg_groups IS NOT NULL AND trim(egg_groups, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(egg_groups, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(egg_groups, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'habitat' AS columna,
  count(*) FILTER (WHERE habitat IS NULL) AS nulos,
  count(*) FILTER (WHERE habitat IS NOT NULL AND trim(habitat, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(habitat, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(habitat, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'growth_rate' AS columna,
  count(*) FILTER (WHERE growth_rate IS NULL) AS nulos,
  count(*) FILTER (WHERE growth_rate IS NOT NULL AND trim(growth_rate, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(growth_rate, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(growth_rate, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'capture_rate' AS columna,
  count(*) FILTER (WHERE capture_rate IS NULL) AS nulos,
  count(*) FILTER (WHERE capture_rate IS NOT NULL AND trim(capture_rate, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(capture_rate, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(capture_rate, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'base_happiness' AS columna,
  count(*) FILTER (WHERE base_happiness IS NULL) AS nulos,
  count(*) FILTER (WHERE base_happiness IS NOT NULL AND trim(base_happiness, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(base_happiness, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(base_happiness, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'genus' AS columna,
  count(*) FILTER (WHERE genus IS NULL) AS nulos,
  count(*) FILTER (WHERE genus IS NOT NULL AND trim(genus, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(genus, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(genus, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'evolution_chain_id' AS columna,
  count(*) FILTER (WHERE evolution_chain_id IS NULL) AS nulos,
  count(*) FILTER (WHERE evolution_chain_id IS NOT NULL AND trim(evolution_chain_id, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(evolution_chain_id, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(evolution_chain_id, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'flavor_text' AS columna,
  count(*) FILTER (WHERE flavor_text IS NULL) AS nulos,
  count(*) FILTER (WHERE flavor_text IS NOT NULL AND trim(flavor_text, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(flavor_text, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(flavor_text, ' ')) > 120) AS largos
FROM dex_stage
UNION ALL
SELECT 'sprite_url' AS columna,
  count(*) FILTER (WHERE sprite_url IS NULL) AS nulos,
  count(*) FILTER (WHERE sprite_url IS NOT NULL AND trim(sprite_url, ' ') = '') AS vacios,
  count(*) FILTER (WHERE regexp_full_match(sprite_url, '[0-9]+')) AS digitos,
  count(*) FILTER (WHERE length(trim(sprite_url, ' ')) > 120) AS largos
FROM dex_stage
