SELECT raw_id, generacion_id FROM typed_rows
WHERE generacion_id IS NOT NULL AND generacion_id NOT IN (SELECT generacion_id FROM cohorts)
