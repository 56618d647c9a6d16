-- Distinct visits in wide form with the vegetation-present flag.
SELECT region, site, survey_number, source_file, CAST(timezone('UTC', date) AS DATE) AS obs_date,
       chara, ceratophyllum, hydrilla, najas_guadalupensis, najas_marina, potamogeton, vallisneria, utricularia,
       CASE WHEN chara + ceratophyllum + hydrilla + najas_guadalupensis + najas_marina + potamogeton
                 + vallisneria + utricularia > 0 THEN 1 ELSE 0 END AS present
FROM (
  SELECT DISTINCT * EXCLUDE (record_id, file_row, loaded_at)
    REPLACE (coalesce(chara, 0) AS chara, coalesce(ceratophyllum, 0) AS ceratophyllum,
             coalesce(hydrilla, 0) AS hydrilla, coalesce(najas_guadalupensis, 0) AS najas_guadalupensis,
             coalesce(najas_marina, 0) AS najas_marina, coalesce(potamogeton, 0) AS potamogeton,
             coalesce(vallisneria, 0) AS vallisneria, coalesce(utricularia, 0) AS utricularia)
  FROM sav_records
  WHERE sav_status IS NULL OR NOT contains(lower(sav_status), 'not visited')
)
