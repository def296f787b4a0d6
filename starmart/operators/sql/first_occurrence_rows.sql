SELECT min(raw_id) AS raw_id, dex_number, name FROM dex_stage GROUP BY dex_number, name
