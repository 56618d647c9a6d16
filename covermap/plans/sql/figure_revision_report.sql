-- Survey figures as they stood at the start of 2024 and as they stand now.
WITH rows AS (
  SELECT DISTINCT record_id, region, survey_number, CAST(date AS DATE) AS day, loaded_at, chara, ceratophyllum, hydrilla,
    najas_guadalupensis, najas_marina, potamogeton, vallisneria, utricularia
  FROM sav_records
  WHERE region IN (SELECT region FROM cell_registry)
    AND (sav_status IS NULL OR NOT contains(lower(sav_status), 'not visited'))
), long AS (
  SELECT * FROM rows UNPIVOT INCLUDE NULLS (cover FOR species IN (chara, ceratophyllum, hydrilla, najas_guadalupensis,
    najas_marina, potamogeton, vallisneria, utricularia))
), now AS (
  SELECT region, survey_number, species, CASE WHEN count(day) = count(*) THEN min(day) END AS obs_date, count(*) AS n,
    count(*) FILTER (cover <> 0) / count(*) AS frequency, coalesce(sum(cover), 0.0) AS abundance, max(loaded_at) AS last_loaded
  FROM long GROUP BY ALL
), before AS (
  SELECT region, survey_number, species, CASE WHEN count(day) = count(*) THEN min(day) END AS obs_date, count(*) AS n,
    count(*) FILTER (cover <> 0) / count(*) AS frequency, coalesce(sum(cover), 0.0) AS abundance
  FROM long WHERE loaded_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00' GROUP BY ALL
)
SELECT now.region, now.survey_number, now.species, before.obs_date AS obs_date_then, now.obs_date AS obs_date_now,
  before.n AS n_then, now.n AS n_now, before.frequency AS frequency_then, now.frequency AS frequency_now,
  before.abundance AS abundance_then, now.abundance AS abundance_now, now.last_loaded
FROM now JOIN before ON now.region = before.region AND now.species = before.species
  AND now.survey_number IS NOT DISTINCT FROM before.survey_number
WHERE now.n > before.n
