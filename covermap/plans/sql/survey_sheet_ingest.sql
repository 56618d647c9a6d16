-- Typed survey rows with parsed coordinates and visit, location and score flags.
WITH r AS (SELECT DISTINCT * FROM sav_records),
t AS (SELECT *, TRY_CAST(regexp_replace(lat_dd, '^\s+|\s+$', '', 'g') AS DOUBLE) AS lat,
             TRY_CAST(regexp_replace(long_dd, '^\s+|\s+$', '', 'g') AS DOUBLE) AS lon FROM r)
SELECT record_id, source_file, file_row, loaded_at, CAST(timezone('UTC', date) AS DATE) AS obs_date,
       region, site, survey_number, sav_status, lat, lon,
       CASE WHEN NOT isnan(chara) THEN chara END AS chara,
       CASE WHEN NOT isnan(ceratophyllum) THEN ceratophyllum END AS ceratophyllum,
       CASE WHEN NOT isnan(hydrilla) THEN hydrilla END AS hydrilla,
       CASE WHEN NOT isnan(najas_guadalupensis) THEN najas_guadalupensis END AS najas_guadalupensis,
       CASE WHEN NOT isnan(najas_marina) THEN najas_marina END AS najas_marina,
       CASE WHEN NOT isnan(potamogeton) THEN potamogeton END AS potamogeton,
       CASE WHEN NOT isnan(vallisneria) THEN vallisneria END AS vallisneria,
       CASE WHEN NOT isnan(utricularia) THEN utricularia END AS utricularia,
       sav_status IS NULL OR NOT contains(lower(sav_status), 'not visited') AS visited,
       lat IS NOT NULL AS located,
       NOT coalesce(list_bool_or(list_transform(
             [chara, ceratophyllum, hydrilla, najas_guadalupensis, najas_marina, potamogeton, vallisneria, utricularia],
             lambda v: v IS NOT NULL AND NOT isnan(v) AND (v < 0 OR v > 3))), false) AS cover_ok
FROM t
