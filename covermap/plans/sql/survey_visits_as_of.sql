-- The current-visit table as it stood at 2024-01-01 00:00:00 UTC.
WITH r AS (SELECT DISTINCT * FROM sav_records
           WHERE region IS NOT NULL AND site IS NOT NULL AND survey_number IS NOT NULL
             AND loaded_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY region, site, survey_number
                                        ORDER BY loaded_at DESC, record_id DESC) AS rn
           FROM r)
SELECT region, site, survey_number, record_id, source_file, loaded_at, sav_status,
       chara, ceratophyllum, hydrilla, najas_guadalupensis, najas_marina, potamogeton, vallisneria, utricularia,
       CAST(timezone('UTC', date) AS DATE) AS obs_date
FROM ranked WHERE rn = 1
