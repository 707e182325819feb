-- Every day of each brick month with its band name and the date parsed back.
WITH m AS (SELECT DISTINCT month_start FROM rain_brick),
d AS (SELECT month_start, CAST(unnest(range(1, day(last_day(month_start)) + 1)) AS INTEGER) AS n FROM m)
SELECT month_start, n, 'd' || strftime(month_start + (n - 1) * INTERVAL 1 DAY, '%Y.%m.%d') AS band_name,
       CAST(month_start + (n - 1) * INTERVAL 1 DAY AS DATE) AS date FROM d
