SELECT raw_id, CASE WHEN habitat IS NULL OR trim(habitat, ' ') = '' THEN 'Desconocido' ELSE habitat END AS habitat
FROM dex_stage
