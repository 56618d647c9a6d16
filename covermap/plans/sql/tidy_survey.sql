-- Visited rows, each record once, with the UTC observation date and the display label.
SELECT record_id, source_file, file_row, loaded_at, CAST(timezone('UTC', date) AS DATE) AS obs_date,
       region, site, survey_number, sav_status, water_year, season, cell, lat_dd, long_dd, water_depth_ft,
       chara, ceratophyllum, hydrilla, najas_guadalupensis, najas_marina, potamogeton, vallisneria,
       utricularia, filamentous_algae, nymphaea, pistia, eichhornia, typha, ludwigia, crew, comments,
       regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
         region, '_', ' C'), 'A1', 'A-1'), 'A2', 'A-2'), 'A34', 'A-34'), 'A5', 'A-56') AS cell_name
FROM (SELECT DISTINCT * FROM sav_records)
WHERE sav_status IS NULL OR NOT contains(lower(sav_status), 'not visited')
