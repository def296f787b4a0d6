SELECT 'carga.stg_criatura_raw' AS tabla, count(*) AS total_filas FROM dex_stage
UNION ALL SELECT 'modelo.dim_criatura', count(*) FROM accepted_entities
UNION ALL SELECT 'modelo.fact_estadisticas_criatura', count(*) FROM accepted_entities
