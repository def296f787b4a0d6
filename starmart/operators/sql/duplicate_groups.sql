SELECT dex_number, name, count(*) AS total_repeticiones
FROM dex_stage GROUP BY dex_number, name HAVING count(*) > 1
ORDER BY total_repeticiones DESC, name NULLS LAST, dex_number
