-- Field effort per region and survey.
WITH r AS (SELECT DISTINCT * FROM sav_records),
f AS (SELECT *, coalesce(contains(lower(sav_status), 'not visited'), false) AS skipped,
             CAST(timezone('UTC', date) AS DATE) AS d FROM r)
SELECT region, survey_number, count(*) AS n_rows,
       count(CASE WHEN skipped THEN 1 END) AS not_visited,
       count(CASE WHEN sav_status IS NULL THEN 1 END) AS null_status,
       count(CASE WHEN NOT skipped AND (lat_dd IS NULL OR lat_dd = '<Null>') THEN 1 END) AS unlocated,
       count(DISTINCT site) AS n_sites, min(d) AS first_date, max(d) AS last_date,
       count(CASE WHEN date IS NULL THEN 1 END) AS null_dates
FROM f GROUP BY region, survey_number
