-- Groups of rows equal except in tracked covers that disagree on a species.
WITH r AS (
  SELECT DISTINCT * EXCLUDE (file_row, loaded_at)
    REPLACE (coalesce(chara, 0) AS chara, coalesce(ceratophyllum, 0) AS ceratophyllum,
             coalesce(hydrilla, 0) AS hydrilla, coalesce(najas_guadalupensis, 0) AS najas_guadalupensis,
             coalesce(najas_marina, 0) AS najas_marina, coalesce(potamogeton, 0) AS potamogeton,
             coalesce(vallisneria, 0) AS vallisneria, coalesce(utricularia, 0) AS utricularia)
  FROM sav_records
),
long AS (
  SELECT * FROM r UNPIVOT (cover FOR species IN (chara, ceratophyllum, hydrilla, najas_guadalupensis,
                                                najas_marina, potamogeton, vallisneria, utricularia))
)
SELECT region, site, survey_number, source_file, date, species, count(*) AS n_rows, count(DISTINCT cover) AS n_values
FROM long
GROUP BY source_file, date, region, site, survey_number, sav_status, water_year, season, cell, lat_dd, long_dd,
         water_depth_ft, filamentous_algae, nymphaea, pistia, eichhornia, typha, ludwigia, crew, comments, species
HAVING count(DISTINCT cover) > 1
