-- Total tracked cover and visits per located site and display month.
WITH kept AS (
  SELECT DISTINCT record_id, region, site, survey_number, CAST(timezone('UTC', date) AS DATE) AS d,
         coalesce(chara, 0) + coalesce(ceratophyllum, 0) + coalesce(hydrilla, 0) + coalesce(najas_guadalupensis, 0)
         + coalesce(najas_marina, 0) + coalesce(potamogeton, 0) + coalesce(vallisneria, 0)
         + coalesce(utricularia, 0) AS row_total
  FROM sav_records
  WHERE (sav_status IS NULL OR NOT contains(lower(sav_status), 'not visited'))
    AND region IN (SELECT region FROM cell_registry)
    AND lat_dd IS NOT NULL AND lat_dd <> '<Null>'
),
surveys AS (
  SELECT region, survey_number,
         strftime(CASE WHEN count(d) = count(*) THEN min(d) END, '%Y %b') AS display_date
  FROM kept GROUP BY region, survey_number
)
SELECT k.region, k.site, s.display_date, sum(k.row_total) AS total_cover, count(*) AS n_visits
FROM kept k JOIN surveys s ON k.region = s.region AND k.survey_number IS NOT DISTINCT FROM s.survey_number
GROUP BY k.region, k.site, s.display_date
