-- Per registered region, survey and species: rows, rows with the species, frequency, summed
-- cover, relative coverage, and the share of distinct visits with any tracked cover.
WITH rec AS (SELECT DISTINCT * FROM sav_records),
vis AS (
  SELECT * FROM rec
  WHERE (sav_status IS NULL OR NOT contains(lower(sav_status), 'not visited'))
    AND region IN (SELECT region FROM cell_registry)
),
long AS (
  SELECT * FROM (SELECT region, survey_number, CAST(timezone('UTC', date) AS DATE) AS d,
                        chara, ceratophyllum, hydrilla, najas_guadalupensis, najas_marina,
                        potamogeton, vallisneria, utricularia FROM vis)
  UNPIVOT INCLUDE NULLS (cover FOR species IN (chara, ceratophyllum, hydrilla, najas_guadalupensis,
                                               najas_marina, potamogeton, vallisneria, utricularia))
),
stats AS (
  SELECT region, survey_number, species,
         CASE WHEN count(d) = count(*) THEN min(d) END AS obs_date,
         count(*) AS n,
         count(CASE WHEN cover <> 0 THEN 1 END) AS count,
         coalesce(sum(cover), 0.0) AS abundance
  FROM long GROUP BY region, survey_number, species
),
distinct_visits AS (
  SELECT DISTINCT * EXCLUDE (record_id, file_row, loaded_at)
    REPLACE (coalesce(chara, 0) AS chara, coalesce(ceratophyllum, 0) AS ceratophyllum,
             coalesce(hydrilla, 0) AS hydrilla, coalesce(najas_guadalupensis, 0) AS najas_guadalupensis,
             coalesce(najas_marina, 0) AS najas_marina, coalesce(potamogeton, 0) AS potamogeton,
             coalesce(vallisneria, 0) AS vallisneria, coalesce(utricularia, 0) AS utricularia)
  FROM vis
),
presence AS (
  SELECT region, survey_number,
         CAST(sum(CASE WHEN chara + ceratophyllum + hydrilla + najas_guadalupensis + najas_marina
                            + potamogeton + vallisneria + utricularia > 0 THEN 1 ELSE 0 END) AS DOUBLE)
           / count(*) AS presence_frequency
  FROM distinct_visits GROUP BY region, survey_number
)
SELECT s.region, CAST(s.survey_number AS INTEGER) AS survey_number, s.species, s.obs_date,
       CAST(s.n AS BIGINT) AS n, CAST(s.count AS BIGINT) AS count,
       CAST(s.count AS DOUBLE) / s.n AS frequency,
       CAST(s.abundance AS DOUBLE) AS abundance,
       s.abundance / 3.0 / s.n * 100.0 AS relative_coverage,
       p.presence_frequency
FROM stats s
LEFT JOIN presence p ON s.region = p.region AND s.survey_number IS NOT DISTINCT FROM p.survey_number
