-- Landed rows per region and UTC arrival day, with not-visited and late rows.
WITH r AS (SELECT DISTINCT record_id, region, sav_status, date, CAST(timezone('UTC', loaded_at) AS DATE) AS arrival_day
           FROM sav_records)
SELECT region, arrival_day, count(*) AS n_rows,
       count(CASE WHEN contains(lower(sav_status), 'not visited') THEN 1 END) AS not_visited,
       count(CASE WHEN date IS NOT NULL AND arrival_day - CAST(timezone('UTC', date) AS DATE) > 60 THEN 1 END) AS late_rows
FROM r GROUP BY region, arrival_day
