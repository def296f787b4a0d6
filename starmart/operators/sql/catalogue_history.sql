, ordered AS (
  SELECT *, row_number() OVER w AS place,
         struct_pack(a := tipo_1, b := tipo_2, c := hp, d := ataque, e := defensa, f := ataque_especial, g := defensa_especial,
                     h := velocidad, i := total_estadisticas, j := altura_m, k := peso_kg, l := generacion_id,
                     m := es_legendario, n := es_mitico, o := es_bebe)::VARCHAR AS valores
  FROM accepted_entities WINDOW w AS (PARTITION BY numero_dex, nombre ORDER BY fecha_carga NULLS FIRST, criatura_id)
), starts AS (
  SELECT *, place = 1 OR valores <> lag(valores) OVER (PARTITION BY numero_dex, nombre ORDER BY place) AS starts FROM ordered
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY numero_dex, nombre ORDER BY place) AS version FROM starts
), spans AS (
  SELECT numero_dex, nombre, version, arg_min(criatura_id, place) AS raw_id, arg_min_null(fecha_carga, place) AS since, count(*) AS registros
  FROM numbered GROUP BY ALL
)
SELECT numero_dex, nombre, version::INT, raw_id, since, lead(since) OVER (PARTITION BY numero_dex, nombre ORDER BY version), registros
FROM spans
