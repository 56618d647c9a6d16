-- One row per visited record and tracked species, null covers kept.
WITH vis AS (
  SELECT DISTINCT record_id, region, site, survey_number, CAST(timezone('UTC', date) AS DATE) AS obs_date,
         chara, ceratophyllum, hydrilla, najas_guadalupensis, najas_marina, potamogeton, vallisneria, utricularia
  FROM sav_records
  WHERE sav_status IS NULL OR NOT contains(lower(sav_status), 'not visited')
)
SELECT record_id, species, region, site, survey_number, obs_date,
       CAST(list_position(['chara', 'ceratophyllum', 'hydrilla', 'najas_guadalupensis', 'najas_marina',
                           'potamogeton', 'vallisneria', 'utricularia'], species) - 1 AS INTEGER) AS species_ord,
       cover
FROM vis UNPIVOT INCLUDE NULLS (cover FOR species IN (chara, ceratophyllum, hydrilla, najas_guadalupensis,
                                                      najas_marina, potamogeton, vallisneria, utricularia))
