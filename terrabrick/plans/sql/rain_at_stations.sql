-- Daily rain of 2024 at each gauge's coarse cell.
WITH long AS (
  SELECT px, py, month_start, n, CAST(month_start + (n - 1) * INTERVAL 1 DAY AS DATE) AS date,
         CASE WHEN NOT isnan(v) AND v >= 0 THEN CAST(v AS DOUBLE) END AS precipitation
  FROM (SELECT px, py, month_start, unnest([band_1, band_2, band_3, band_4, band_5, band_6, band_7, band_8, band_9, band_10, band_11, band_12, band_13, band_14, band_15, band_16, band_17, band_18, band_19, band_20, band_21, band_22, band_23, band_24, band_25, band_26, band_27, band_28, band_29, band_30, band_31]) AS v, unnest(range(1, 32)) AS n FROM rain_brick)
  WHERE n <= day(last_day(month_start))),
st AS (SELECT station_id, CAST(floor((longitude - 34) * 64) AS BIGINT) AS px,
              CAST(floor((latitude - 1) * -64) AS BIGINT) AS py FROM gauge_stations
       WHERE longitude IS NOT NULL AND latitude IS NOT NULL)
SELECT st.station_id, long.date, long.precipitation FROM st JOIN long USING (px, py)
WHERE st.px >= 0 AND st.py >= 0 AND long.date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
