-- Species frequency and abundance per registered region, water year and season.
WITH vis AS (
  SELECT DISTINCT record_id, region, water_year, survey_number,
         CASE lower(regexp_replace(season, '^\s+|\s+$', '', 'g')) WHEN 'wet' THEN 'Wet' WHEN 'dry' THEN 'Dry' END AS season,
         chara, ceratophyllum, hydrilla, najas_guadalupensis, najas_marina, potamogeton, vallisneria, utricularia
  FROM sav_records WHERE (sav_status IS NULL OR NOT contains(lower(sav_status), 'not visited')) AND region IN (SELECT region FROM cell_registry)
),
n AS (SELECT region, water_year, season, count(*) AS n_visits, count(DISTINCT survey_number) AS n_surveys
      FROM vis GROUP BY region, water_year, season),
long AS (
  SELECT * FROM vis UNPIVOT INCLUDE NULLS (cover FOR species IN (chara, ceratophyllum, hydrilla,
      najas_guadalupensis, najas_marina, potamogeton, vallisneria, utricularia))
),
s AS (SELECT region, water_year, season, species, count(CASE WHEN cover <> 0 THEN 1 END) AS count,
             CAST(coalesce(sum(cover), 0.0) AS DOUBLE) AS abundance
      FROM long GROUP BY region, water_year, season, species)
SELECT s.region, s.water_year, s.season, s.species, n.n_visits, n.n_surveys, s.count,
       CAST(s.count AS DOUBLE) / n.n_visits AS frequency, s.abundance, s.abundance / n.n_visits AS mean_cover
FROM s JOIN n ON s.region = n.region AND s.water_year IS NOT DISTINCT FROM n.water_year
             AND s.season IS NOT DISTINCT FROM n.season
