-- Six age-group sums per 2020 pixel row; fill values and NULL count 0.
WITH p AS (SELECT DISTINCT ON (year, tile_id, px, py) * FROM population_bands WHERE year = 2020)
SELECT tile_id, px, py, CASE WHEN F_0 >= 0 THEN CAST(F_0 AS DOUBLE) ELSE 0 END + CASE WHEN F_1 >= 0 THEN CAST(F_1 AS DOUBLE) ELSE 0 END + CASE WHEN M_0 >= 0 THEN CAST(M_0 AS DOUBLE) ELSE 0 END + CASE WHEN M_1 >= 0 THEN CAST(M_1 AS DOUBLE) ELSE 0 END AS children_under_5, CASE WHEN F_15 >= 0 THEN CAST(F_15 AS DOUBLE) ELSE 0 END + CASE WHEN F_20 >= 0 THEN CAST(F_20 AS DOUBLE) ELSE 0 END + CASE WHEN M_15 >= 0 THEN CAST(M_15 AS DOUBLE) ELSE 0 END + CASE WHEN M_20 >= 0 THEN CAST(M_20 AS DOUBLE) ELSE 0 END AS youth_15_24, CASE WHEN M_0 >= 0 THEN CAST(M_0 AS DOUBLE) ELSE 0 END + CASE WHEN M_1 >= 0 THEN CAST(M_1 AS DOUBLE) ELSE 0 END + CASE WHEN M_5 >= 0 THEN CAST(M_5 AS DOUBLE) ELSE 0 END + CASE WHEN M_10 >= 0 THEN CAST(M_10 AS DOUBLE) ELSE 0 END + CASE WHEN M_15 >= 0 THEN CAST(M_15 AS DOUBLE) ELSE 0 END + CASE WHEN M_20 >= 0 THEN CAST(M_20 AS DOUBLE) ELSE 0 END + CASE WHEN M_25 >= 0 THEN CAST(M_25 AS DOUBLE) ELSE 0 END + CASE WHEN M_30 >= 0 THEN CAST(M_30 AS DOUBLE) ELSE 0 END + CASE WHEN M_35 >= 0 THEN CAST(M_35 AS DOUBLE) ELSE 0 END + CASE WHEN M_40 >= 0 THEN CAST(M_40 AS DOUBLE) ELSE 0 END + CASE WHEN M_45 >= 0 THEN CAST(M_45 AS DOUBLE) ELSE 0 END + CASE WHEN M_50 >= 0 THEN CAST(M_50 AS DOUBLE) ELSE 0 END + CASE WHEN M_55 >= 0 THEN CAST(M_55 AS DOUBLE) ELSE 0 END + CASE WHEN M_60 >= 0 THEN CAST(M_60 AS DOUBLE) ELSE 0 END + CASE WHEN M_65 >= 0 THEN CAST(M_65 AS DOUBLE) ELSE 0 END + CASE WHEN M_70 >= 0 THEN CAST(M_70 AS DOUBLE) ELSE 0 END + CASE WHEN M_75 >= 0 THEN CAST(M_75 AS DOUBLE) ELSE 0 END + CASE WHEN M_80 >= 0 THEN CAST(M_80 AS DOUBLE) ELSE 0 END AS all_men, CASE WHEN F_15 >= 0 THEN CAST(F_15 AS DOUBLE) ELSE 0 END + CASE WHEN F_20 >= 0 THEN CAST(F_20 AS DOUBLE) ELSE 0 END + CASE WHEN F_25 >= 0 THEN CAST(F_25 AS DOUBLE) ELSE 0 END + CASE WHEN F_30 >= 0 THEN CAST(F_30 AS DOUBLE) ELSE 0 END + CASE WHEN F_35 >= 0 THEN CAST(F_35 AS DOUBLE) ELSE 0 END + CASE WHEN F_40 >= 0 THEN CAST(F_40 AS DOUBLE) ELSE 0 END + CASE WHEN F_45 >= 0 THEN CAST(F_45 AS DOUBLE) ELSE 0 END AS women_reproductive_15_49, CASE WHEN F_0 >= 0 THEN CAST(F_0 AS DOUBLE) ELSE 0 END + CASE WHEN F_1 >= 0 THEN CAST(F_1 AS DOUBLE) ELSE 0 END + CASE WHEN F_5 >= 0 THEN CAST(F_5 AS DOUBLE) ELSE 0 END + CASE WHEN F_10 >= 0 THEN CAST(F_10 AS DOUBLE) ELSE 0 END + CASE WHEN F_15 >= 0 THEN CAST(F_15 AS DOUBLE) ELSE 0 END + CASE WHEN F_20 >= 0 THEN CAST(F_20 AS DOUBLE) ELSE 0 END + CASE WHEN F_25 >= 0 THEN CAST(F_25 AS DOUBLE) ELSE 0 END + CASE WHEN F_30 >= 0 THEN CAST(F_30 AS DOUBLE) ELSE 0 END + CASE WHEN F_35 >= 0 THEN CAST(F_35 AS DOUBLE) ELSE 0 END + CASE WHEN F_40 >= 0 THEN CAST(F_40 AS DOUBLE) ELSE 0 END + CASE WHEN F_45 >= 0 THEN CAST(F_45 AS DOUBLE) ELSE 0 END + CASE WHEN F_50 >= 0 THEN CAST(F_50 AS DOUBLE) ELSE 0 END + CASE WHEN F_55 >= 0 THEN CAST(F_55 AS DOUBLE) ELSE 0 END + CASE WHEN F_60 >= 0 THEN CAST(F_60 AS DOUBLE) ELSE 0 END + CASE WHEN F_65 >= 0 THEN CAST(F_65 AS DOUBLE) ELSE 0 END + CASE WHEN F_70 >= 0 THEN CAST(F_70 AS DOUBLE) ELSE 0 END + CASE WHEN F_75 >= 0 THEN CAST(F_75 AS DOUBLE) ELSE 0 END + CASE WHEN F_80 >= 0 THEN CAST(F_80 AS DOUBLE) ELSE 0 END AS all_women, CASE WHEN F_60 >= 0 THEN CAST(F_60 AS DOUBLE) ELSE 0 END + CASE WHEN F_65 >= 0 THEN CAST(F_65 AS DOUBLE) ELSE 0 END + CASE WHEN F_70 >= 0 THEN CAST(F_70 AS DOUBLE) ELSE 0 END + CASE WHEN F_75 >= 0 THEN CAST(F_75 AS DOUBLE) ELSE 0 END + CASE WHEN F_80 >= 0 THEN CAST(F_80 AS DOUBLE) ELSE 0 END + CASE WHEN M_60 >= 0 THEN CAST(M_60 AS DOUBLE) ELSE 0 END + CASE WHEN M_65 >= 0 THEN CAST(M_65 AS DOUBLE) ELSE 0 END + CASE WHEN M_70 >= 0 THEN CAST(M_70 AS DOUBLE) ELSE 0 END + CASE WHEN M_75 >= 0 THEN CAST(M_75 AS DOUBLE) ELSE 0 END + CASE WHEN M_80 >= 0 THEN CAST(M_80 AS DOUBLE) ELSE 0 END AS elderly_60_plus FROM p
