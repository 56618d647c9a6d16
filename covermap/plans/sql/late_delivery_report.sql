-- Landing delay per region and water year.
WITH r AS (SELECT DISTINCT record_id, region, water_year,
                  CAST(CAST(timezone('UTC', loaded_at) AS DATE) - CAST(timezone('UTC', date) AS DATE) AS INTEGER) AS lag_days
           FROM sav_records WHERE date IS NOT NULL AND region IS NOT NULL)
SELECT region, water_year, count(*) AS n_rows, count(CASE WHEN lag_days > 60 THEN 1 END) AS late_rows,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days, CAST(quantile_disc(lag_days, 0.5) AS INTEGER) AS median_lag_days
FROM r GROUP BY region, water_year
