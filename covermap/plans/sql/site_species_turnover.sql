-- Species gained and lost at each site between consecutive surveys with rows.
WITH vis AS (
  SELECT DISTINCT record_id, region, site, survey_number,
         chara, ceratophyllum, hydrilla, najas_guadalupensis, najas_marina, potamogeton, vallisneria, utricularia
  FROM sav_records WHERE (sav_status IS NULL OR NOT contains(lower(sav_status), 'not visited')) AND region IN (SELECT region FROM cell_registry) AND site IS NOT NULL AND survey_number IS NOT NULL
),
m AS (
  SELECT region, site, survey_number,
         bool_or(chara > 0) AS s0, bool_or(ceratophyllum > 0) AS s1, bool_or(hydrilla > 0) AS s2,
         bool_or(najas_guadalupensis > 0) AS s3, bool_or(najas_marina > 0) AS s4, bool_or(potamogeton > 0) AS s5,
         bool_or(vallisneria > 0) AS s6, bool_or(utricularia > 0) AS s7
  FROM vis GROUP BY region, site, survey_number
),
l AS (
  SELECT region, site, survey_number,
         [coalesce(s0, false), coalesce(s1, false), coalesce(s2, false), coalesce(s3, false),
          coalesce(s4, false), coalesce(s5, false), coalesce(s6, false), coalesce(s7, false)] AS now,
         lag(survey_number) OVER w AS prev_survey_number,
         lag([coalesce(s0, false), coalesce(s1, false), coalesce(s2, false), coalesce(s3, false),
              coalesce(s4, false), coalesce(s5, false), coalesce(s6, false), coalesce(s7, false)]) OVER w AS prev
  FROM m WINDOW w AS (PARTITION BY region, site ORDER BY survey_number)
),
names AS (SELECT ['chara', 'ceratophyllum', 'hydrilla', 'najas_guadalupensis', 'najas_marina',
                  'potamogeton', 'vallisneria', 'utricularia'] AS nm)
SELECT region, site, survey_number, prev_survey_number,
       CAST(len(list_filter(range(1, 9), lambda i: now[i])) AS INTEGER) AS n_present,
       CAST(len(list_filter(range(1, 9), lambda i: now[i] AND NOT prev[i])) AS INTEGER) AS gained,
       CAST(len(list_filter(range(1, 9), lambda i: prev[i] AND NOT now[i])) AS INTEGER) AS lost,
       list_transform(list_filter(range(1, 9), lambda i: now[i] AND NOT prev[i]), lambda i: nm[i]) AS gained_species,
       list_transform(list_filter(range(1, 9), lambda i: prev[i] AND NOT now[i]), lambda i: nm[i]) AS lost_species
FROM l, names WHERE prev_survey_number IS NOT NULL
