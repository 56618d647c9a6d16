-- Every cover cell holding a score other than 0, 1, 2 or 3.
WITH r AS (SELECT DISTINCT * FROM sav_records)
SELECT record_id, region, site, survey_number, column_name, value
FROM r UNPIVOT (value FOR column_name IN (chara, ceratophyllum, hydrilla, najas_guadalupensis, najas_marina,
                                          potamogeton, vallisneria, utricularia, filamentous_algae, nymphaea,
                                          pistia, eichhornia, typha, ludwigia))
WHERE isnan(value) OR value NOT IN (0, 1, 2, 3)
