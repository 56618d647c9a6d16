-- Each located site's dominant species per display month and whether it changed.
WITH kept AS (
  SELECT DISTINCT record_id, region, site, survey_number, CAST(timezone('UTC', date) AS DATE) AS d, lat_dd, long_dd,
         chara, ceratophyllum, hydrilla, najas_guadalupensis, najas_marina, potamogeton, vallisneria, utricularia
  FROM sav_records
  WHERE (sav_status IS NULL OR NOT contains(lower(sav_status), 'not visited'))
    AND region IN (SELECT region FROM cell_registry)
    AND lat_dd IS NOT NULL AND lat_dd <> '<Null>'
),
surveys AS (
  SELECT region, survey_number, CASE WHEN count(d) = count(*) THEN min(d) END AS first_date
  FROM kept GROUP BY region, survey_number
),
labelled AS (
  SELECT k.*, s.first_date, strftime(s.first_date, '%Y %b') AS display_date,
         CAST(round_even(TRY_CAST(regexp_replace(k.long_dd, '^\s+|\s+$', '', 'g') AS DECIMAL(18, 8)), 3) AS DOUBLE) AS x,
         CAST(round_even(TRY_CAST(regexp_replace(k.lat_dd, '^\s+|\s+$', '', 'g') AS DECIMAL(18, 8)), 3) AS DOUBLE) AS y,
         coalesce(chara, 0) + coalesce(ceratophyllum, 0) + coalesce(hydrilla, 0) + coalesce(najas_guadalupensis, 0)
         + coalesce(najas_marina, 0) + coalesce(potamogeton, 0) + coalesce(vallisneria, 0)
         + coalesce(utricularia, 0) AS row_total
  FROM kept k JOIN surveys s ON k.region = s.region AND k.survey_number IS NOT DISTINCT FROM s.survey_number
),
pairs AS (
  SELECT region, site, display_date, survey_number, record_id, x, y, species,
         CAST(list_position(['chara', 'ceratophyllum', 'hydrilla', 'najas_guadalupensis', 'najas_marina',
                             'potamogeton', 'vallisneria', 'utricularia'], species) - 1 AS INTEGER) AS species_ord,
         cover
  FROM labelled UNPIVOT INCLUDE NULLS (cover FOR species IN (chara, ceratophyllum, hydrilla, najas_guadalupensis,
                                                            najas_marina, potamogeton, vallisneria, utricularia))
),
totals AS (
  SELECT region, site, display_date, sum(row_total) AS total_cover FROM labelled GROUP BY region, site, display_date
),
months AS (
  SELECT region, site, display_date, date_trunc('month', min(first_date)) AS month_start
  FROM labelled WHERE first_date IS NOT NULL GROUP BY region, site, display_date
),
picks AS (
  SELECT region, site, display_date, species FROM (
    SELECT *, row_number() OVER (PARTITION BY region, site, display_date
                                 ORDER BY cover DESC, species_ord, record_id) AS rn
    FROM pairs WHERE cover IS NOT NULL AND cover <> 0) WHERE rn = 1
),
joined AS (
  SELECT m.region, m.site, m.display_date, CAST(m.month_start AS DATE) AS month_start, p.species
  FROM months m LEFT JOIN picks p ON m.region = p.region AND m.site IS NOT DISTINCT FROM p.site
                                 AND m.display_date IS NOT DISTINCT FROM p.display_date
)
SELECT region, site, display_date, month_start, species,
       lag(species) OVER w AS prev_species,
       CASE WHEN row_number() OVER w > 1 THEN species IS DISTINCT FROM lag(species) OVER w END AS changed
FROM joined
WINDOW w AS (PARTITION BY region, site ORDER BY month_start)
