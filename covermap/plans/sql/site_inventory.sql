-- Master list of sites with surveys visited, date range and last readable position.
WITH r AS (
  SELECT DISTINCT record_id, region, site, survey_number, sav_status, date,
         TRY_CAST(regexp_replace(lat_dd, '^\s+|\s+$', '', 'g') AS DOUBLE) AS lat,
         TRY_CAST(regexp_replace(long_dd, '^\s+|\s+$', '', 'g') AS DOUBLE) AS lon
  FROM sav_records WHERE region IS NOT NULL AND site IS NOT NULL
),
pos AS (
  SELECT region, site, lat AS last_lat, lon AS last_lon FROM (
    SELECT *, row_number() OVER (PARTITION BY region, site ORDER BY date DESC NULLS LAST, record_id DESC) AS rn
    FROM r WHERE lat IS NOT NULL AND lon IS NOT NULL) WHERE rn = 1
)
SELECT a.region, a.site, a.n_rows, a.n_surveys, a.first_date, a.last_date, p.last_lat, p.last_lon
FROM (SELECT region, site, count(*) AS n_rows,
             count(DISTINCT CASE WHEN sav_status IS NULL OR NOT contains(lower(sav_status), 'not visited')
                                 THEN survey_number END) AS n_surveys,
             min(CAST(timezone('UTC', date) AS DATE)) AS first_date, max(CAST(timezone('UTC', date) AS DATE)) AS last_date
      FROM r GROUP BY region, site) a
LEFT JOIN pos p ON a.region = p.region AND a.site = p.site
