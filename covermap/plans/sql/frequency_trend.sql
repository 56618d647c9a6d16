-- Least-squares trend of species frequency per year since 2000-01-01, per registered region.
WITH vis AS (
  SELECT DISTINCT record_id, region, survey_number, CAST(timezone('UTC', date) AS DATE) AS d,
         chara, ceratophyllum, hydrilla, najas_guadalupensis, najas_marina, potamogeton, vallisneria, utricularia
  FROM sav_records
  WHERE (sav_status IS NULL OR NOT contains(lower(sav_status), 'not visited'))
    AND region IN (SELECT region FROM cell_registry)
),
long AS (
  SELECT * FROM vis UNPIVOT INCLUDE NULLS (cover FOR species IN (chara, ceratophyllum, hydrilla,
      najas_guadalupensis, najas_marina, potamogeton, vallisneria, utricularia))
),
stats AS (
  SELECT region, survey_number, species, CASE WHEN count(d) = count(*) THEN min(d) END AS obs_date,
         CAST(count(CASE WHEN cover <> 0 THEN 1 END) AS DOUBLE) / count(*) AS frequency
  FROM long GROUP BY region, survey_number, species
),
t AS (SELECT region, species, frequency, (obs_date - DATE '2000-01-01') / 365.25 AS t
      FROM stats WHERE survey_number IS NOT NULL AND obs_date IS NOT NULL)
SELECT region, species, count(*) AS n_surveys,
       CASE WHEN min(t) <> max(t) THEN regr_slope(frequency, t) END AS slope_per_year,
       CASE WHEN min(t) <> max(t) THEN regr_intercept(frequency, t) END AS intercept
FROM t GROUP BY region, species HAVING count(*) >= 2
