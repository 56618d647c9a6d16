-- Sites where a species turned up after a survey without it, with the nearest earlier site by all pairs.
WITH rows AS (
  SELECT DISTINCT record_id, region, site, survey_number, lat_dd, long_dd, chara, ceratophyllum, hydrilla,
    najas_guadalupensis, najas_marina, potamogeton, vallisneria, utricularia
  FROM sav_records
  WHERE region IN (SELECT region FROM cell_registry) AND site IS NOT NULL AND survey_number IS NOT NULL
    AND (sav_status IS NULL OR NOT contains(lower(sav_status), 'not visited'))
), places AS (
  SELECT region, site, avg(lat) AS lat, avg(lon) AS lon
  FROM (SELECT region, site, TRY_CAST(trim(lat_dd) AS DOUBLE) AS lat, TRY_CAST(trim(long_dd) AS DOUBLE) AS lon FROM rows)
  WHERE lat IS NOT NULL AND lon IS NOT NULL
  GROUP BY ALL
), visits AS (
  SELECT region, site, min(survey_number) AS first_visit FROM rows GROUP BY ALL
), present AS (
  SELECT region, species, site, min(survey_number) AS survey_number
  FROM (UNPIVOT rows ON chara, ceratophyllum, hydrilla, najas_guadalupensis, najas_marina, potamogeton, vallisneria,
        utricularia INTO NAME species VALUE cover)
  WHERE cover > 0 AND NOT isnan(cover)
  GROUP BY ALL
), sites AS (
  SELECT present.*, first_visit, lat, lon
  FROM present JOIN visits USING (region, site) LEFT JOIN places USING (region, site)
)
SELECT a.region, a.species, a.site, a.survey_number, count(b.site) AS held_sites,
  min(CASE WHEN a.lat IS NOT NULL AND b.lat IS NOT NULL THEN
    2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) END) AS nearest_m
FROM sites a LEFT JOIN sites b ON a.region = b.region AND a.species = b.species AND b.survey_number < a.survey_number
WHERE a.first_visit < a.survey_number
GROUP BY a.region, a.species, a.site, a.survey_number
