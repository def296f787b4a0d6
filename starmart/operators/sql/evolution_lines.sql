, latest AS (
  SELECT *, row_number() OVER (PARTITION BY numero_dex, nombre ORDER BY fecha_carga DESC NULLS LAST, criatura_id DESC) AS rn
  FROM accepted_entities
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cadena_evolutiva ORDER BY total_estadisticas, criatura_id) AS weak,
    row_number() OVER (PARTITION BY cadena_evolutiva ORDER BY total_estadisticas DESC, criatura_id) AS strong
  FROM latest WHERE rn = 1 AND cadena_evolutiva IS NOT NULL
)
SELECT cadena_evolutiva, count(*), max(nombre) FILTER (weak = 1), min(total_estadisticas), max(nombre) FILTER (strong = 1),
  max(total_estadisticas), max(total_estadisticas) - min(total_estadisticas)
FROM ranked GROUP BY cadena_evolutiva
