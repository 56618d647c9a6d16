-- Typed survey rows as streamed: one row per record_id.
WITH r AS (SELECT DISTINCT * FROM sav_records)
SELECT record_id, loaded_at, region, site, survey_number, sav_status, CAST(timezone('UTC', date) AS DATE) AS obs_date,
       sav_status IS NULL OR NOT contains(lower(sav_status), 'not visited') AS visited,
       CASE WHEN NOT isnan(chara) THEN chara END AS chara,
       CASE WHEN NOT isnan(ceratophyllum) THEN ceratophyllum END AS ceratophyllum,
       CASE WHEN NOT isnan(hydrilla) THEN hydrilla END AS hydrilla,
       CASE WHEN NOT isnan(najas_guadalupensis) THEN najas_guadalupensis END AS najas_guadalupensis,
       CASE WHEN NOT isnan(najas_marina) THEN najas_marina END AS najas_marina,
       CASE WHEN NOT isnan(potamogeton) THEN potamogeton END AS potamogeton,
       CASE WHEN NOT isnan(vallisneria) THEN vallisneria END AS vallisneria,
       CASE WHEN NOT isnan(utricularia) THEN utricularia END AS utricularia
FROM r
