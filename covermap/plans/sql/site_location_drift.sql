-- Spread of recorded positions per site: mean, largest great-circle distance from it, distinct positions.
WITH r AS (
  SELECT DISTINCT record_id, region, site,
         TRY_CAST(regexp_replace(lat_dd, '^\s+|\s+$', '', 'g') AS DOUBLE) AS lat,
         TRY_CAST(regexp_replace(long_dd, '^\s+|\s+$', '', 'g') AS DOUBLE) AS lon,
         round_even(TRY_CAST(regexp_replace(lat_dd, '^\s+|\s+$', '', 'g') AS DECIMAL(18, 8)), 4) AS lat4,
         round_even(TRY_CAST(regexp_replace(long_dd, '^\s+|\s+$', '', 'g') AS DECIMAL(18, 8)), 4) AS lon4
  FROM sav_records WHERE region IS NOT NULL AND site IS NOT NULL
),
p AS (SELECT * FROM r WHERE lat IS NOT NULL AND lon IS NOT NULL),
m AS (SELECT region, site, count(*) AS n_rows, avg(lat) AS mean_lat, avg(lon) AS mean_lon,
             count(DISTINCT (lat4, lon4)) AS n_positions
      FROM p GROUP BY region, site)
SELECT m.region, m.site, m.n_rows, m.mean_lat, m.mean_lon,
       max(2 * 6371008.8 * asin(sqrt(least(1.0,
           pow(sin((radians(m.mean_lat) - radians(p.lat)) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(m.mean_lat)) * pow(sin((radians(m.mean_lon) - radians(p.lon)) / 2), 2)))))
         AS max_drift_m,
       m.n_positions
FROM m JOIN p ON m.region = p.region AND m.site = p.site
GROUP BY m.region, m.site, m.n_rows, m.mean_lat, m.mean_lon, m.n_positions
