SELECT raw_id, name, hp, attack, defense, base_stat_total, height_m, weight_kg FROM dex_stage
WHERE COALESCE(CASE WHEN regexp_full_match(trim(hp, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
                    THEN TRY_CAST(trim(hp, ' ') AS DECIMAL(38,10)) <= 0 END, false)
   OR COALESCE(CASE WHEN regexp_full_match(trim(attack, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
                    THEN TRY_CAST(trim(attack, ' ') AS DECIMAL(38,10)) < 0 END, false)
   OR COALESCE(CASE WHEN regexp_full_match(trim(defense, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
                    THEN TRY_CAST(trim(defense, ' ') AS DECIMAL(38,10)) < 0 END, false)
   OR COALESCE(CASE WHEN regexp_full_match(trim(base_stat_total, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
                    THEN TRY_CAST(trim(base_stat_total, ' ') AS DECIMAL(38,10)) <= 0 END, false)
   OR COALESCE(CASE WHEN regexp_full_match(trim(height_m, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
                    THEN TRY_CAST(trim(height_m, ' ') AS DECIMAL(38,10)) < 0 END, false)
   OR COALESCE(CASE WHEN regexp_full_match(trim(weight_kg, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
                    THEN TRY_CAST(trim(weight_kg, ' ') AS DECIMAL(38,10)) < 0 END, false)
