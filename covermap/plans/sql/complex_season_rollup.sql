-- Species frequency per water year and season for each cell, each complex and all cells.
WITH vis AS (
  SELECT DISTINCT record_id, region, split_part(region, '_', 1) AS complex, water_year,
         CASE lower(regexp_replace(season, '^\s+|\s+$', '', 'g')) WHEN 'wet' THEN 'Wet' WHEN 'dry' THEN 'Dry' END AS season,
         chara, ceratophyllum, hydrilla, najas_guadalupensis, najas_marina, potamogeton, vallisneria, utricularia
  FROM sav_records WHERE (sav_status IS NULL OR NOT contains(lower(sav_status), 'not visited')) AND region IN (SELECT region FROM cell_registry)
),
long AS (
  SELECT * FROM vis UNPIVOT INCLUDE NULLS (cover FOR species IN (chara, ceratophyllum, hydrilla,
      najas_guadalupensis, najas_marina, potamogeton, vallisneria, utricularia))
),
levels AS (
  SELECT 'region' AS level, region AS key, water_year, season, species, cover FROM long
  UNION ALL SELECT 'complex', complex, water_year, season, species, cover FROM long
  UNION ALL SELECT 'all', NULL, water_year, season, species, cover FROM long
)
SELECT level, key, water_year, season, species, count(*) AS n_visits,
       count(CASE WHEN cover <> 0 THEN 1 END) AS count,
       CAST(count(CASE WHEN cover <> 0 THEN 1 END) AS DOUBLE) / count(*) AS frequency
FROM levels GROUP BY level, key, water_year, season, species
