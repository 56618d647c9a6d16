-- Species statistics for every region text, registered or not, with the survey-number check.
WITH vis AS (
  SELECT DISTINCT record_id, region, survey_number, CAST(timezone('UTC', date) AS DATE) AS d,
         chara, ceratophyllum, hydrilla, najas_guadalupensis, najas_marina, potamogeton, vallisneria, utricularia
  FROM sav_records WHERE (sav_status IS NULL OR NOT contains(lower(sav_status), 'not visited'))
),
long AS (
  SELECT * FROM vis UNPIVOT INCLUDE NULLS (cover FOR species IN (chara, ceratophyllum, hydrilla,
      najas_guadalupensis, najas_marina, potamogeton, vallisneria, utricularia))
)
SELECT region, survey_number, species, CASE WHEN count(d) = count(*) THEN min(d) END AS obs_date,
       count(*) AS n, count(CASE WHEN cover <> 0 THEN 1 END) AS count,
       CAST(count(CASE WHEN cover <> 0 THEN 1 END) AS DOUBLE) / count(*) AS frequency,
       CAST(coalesce(sum(cover), 0.0) AS DOUBLE) AS abundance,
       min(survey_number) AS survey_min, max(survey_number) AS survey_max,
       max(survey_number) - min(survey_number) AS survey_spread
FROM long GROUP BY region, survey_number, species
