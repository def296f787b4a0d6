SELECT CAST(fecha_carga AS DATE) AS dia_carga, nombre_nivel, count(*) AS total_criaturas
FROM accepted_entities GROUP BY 1, 2
