SELECT raw_id, dex_number, name, ranking_repeticion FROM (
  SELECT raw_id, dex_number, name,
    CAST(rank() OVER (PARTITION BY dex_number, name ORDER BY raw_id) AS INTEGER) AS ranking_repeticion
  FROM dex_stage)
WHERE ranking_repeticion > 1
