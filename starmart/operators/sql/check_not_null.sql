SELECT raw_id, columna FROM (
  SELECT raw_id, unnest([
    CASE WHEN numero_dex IS NULL THEN 'numero_dex' END, CASE WHEN s_name IS NULL THEN 'nombre' END,
    CASE WHEN s_type_1 IS NULL THEN 'tipo_1' END, CASE WHEN hp IS NULL THEN 'hp' END,
    CASE WHEN ataque IS NULL THEN 'ataque' END, CASE WHEN defensa IS NULL THEN 'defensa' END,
    CASE WHEN ataque_especial IS NULL THEN 'ataque_especial' END,
    CASE WHEN defensa_especial IS NULL THEN 'defensa_especial' END,
    CASE WHEN velocidad IS NULL THEN 'velocidad' END,
    CASE WHEN total_estadisticas IS NULL THEN 'total_estadisticas' END,
    CASE WHEN generacion_id IS NULL THEN 'generacion_id' END,
    CASE WHEN es_legendario IS NULL THEN 'es_legendario' END, CASE WHEN es_mitico IS NULL THEN 'es_mitico' END,
    CASE WHEN es_bebe IS NULL THEN 'es_bebe' END]) AS columna
  FROM typed_rows)
WHERE columna IS NOT NULL
