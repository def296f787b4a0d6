SELECT generacion_id, nombre_generacion, region_principal FROM cohorts
