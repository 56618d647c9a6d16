-- Survey-to-survey change in species frequency per registered region.
WITH vis AS (
  SELECT DISTINCT record_id, region, survey_number,
         chara, ceratophyllum, hydrilla, najas_guadalupensis, najas_marina, potamogeton, vallisneria, utricularia
  FROM sav_records WHERE (sav_status IS NULL OR NOT contains(lower(sav_status), 'not visited')) AND region IN (SELECT region FROM cell_registry) AND survey_number IS NOT NULL
),
long AS (
  SELECT * FROM vis UNPIVOT INCLUDE NULLS (cover FOR species IN (chara, ceratophyllum, hydrilla,
      najas_guadalupensis, najas_marina, potamogeton, vallisneria, utricularia))
),
f AS (SELECT region, survey_number, species,
             CAST(count(CASE WHEN cover <> 0 THEN 1 END) AS DOUBLE) / count(*) AS frequency
      FROM long GROUP BY region, survey_number, species)
SELECT region, survey_number, species, frequency,
       lag(survey_number) OVER w AS prev_survey_number, lag(frequency) OVER w AS prev_frequency,
       frequency - lag(frequency) OVER w AS delta
FROM f WINDOW w AS (PARTITION BY region, species ORDER BY survey_number)
