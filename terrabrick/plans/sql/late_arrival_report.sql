-- Per acquisition month: distinct pixel rows, rows ingested over 7 days late, longest delay.
WITH px AS (SELECT DISTINCT scene_id, px, py, acquired, ingested_at FROM band_pixels)
SELECT CAST(date_trunc('month', acquired) AS DATE) AS month, count(*) AS n,
       count(*) FILTER (WHERE ingested_at - acquired > INTERVAL 7 DAY) AS n_late,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(acquired)) / 86400000000) AS BIGINT)
         AS max_delay_days
FROM px GROUP BY 1
