-- How often two species share the lead at a site and month, per region.
WITH codom AS (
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
tops AS (
  SELECT region, site, display_date, max(CASE WHEN cover <> 0 THEN cover END) AS top
  FROM pairs GROUP BY region, site, display_date
),
kept_pairs AS (
  SELECT p.*, CASE WHEN t.top IS NULL THEN NULL ELSE p.cover END AS kept_cover,
         row_number() OVER (PARTITION BY p.region, p.site, p.display_date ORDER BY p.species_ord, p.record_id) AS first_rn,
         t.top
  FROM pairs p JOIN tops t ON p.region = t.region AND p.site IS NOT DISTINCT FROM t.site
                          AND p.display_date IS NOT DISTINCT FROM t.display_date
),
chosen AS (
  SELECT * FROM kept_pairs WHERE (top IS NOT NULL AND cover = top) OR (top IS NULL AND first_rn = 1)
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY region, site, display_date) AS n_tied,
         row_number() OVER (PARTITION BY region, site, display_date ORDER BY species_ord, record_id) AS tie_pos
  FROM chosen
)
SELECT r.region, r.site, r.display_date, r.survey_number, r.record_id, r.species, r.kept_cover AS cover,
       t.total_cover,
       CASE WHEN n_tied = 2 AND tie_pos = 1 THEN x + 0.002 WHEN n_tied = 2 AND tie_pos = 2 THEN x - 0.002
            WHEN n_tied = 3 AND tie_pos = 2 THEN x - 0.002 WHEN n_tied = 3 AND tie_pos = 3 THEN x + 0.002
            WHEN n_tied = 4 AND tie_pos = 2 THEN x - 0.002 WHEN n_tied = 4 AND tie_pos = 4 THEN x + 0.002
            ELSE x END AS x,
       CASE WHEN n_tied = 4 AND tie_pos = 1 THEN y - 0.002 WHEN n_tied = 4 AND tie_pos = 3 THEN y + 0.002
            ELSE y END AS y,
       CAST(n_tied AS BIGINT) AS n_tied, CAST(tie_pos AS INTEGER) AS tie_pos
FROM ranked r JOIN totals t ON r.region = t.region AND r.site IS NOT DISTINCT FROM t.site
                           AND r.display_date IS NOT DISTINCT FROM t.display_date
),
sets AS (SELECT DISTINCT region, site, display_date, species FROM codom WHERE cover IS NOT NULL),
ords AS (SELECT *, list_position(['chara', 'ceratophyllum', 'hydrilla', 'najas_guadalupensis', 'najas_marina',
                                  'potamogeton', 'vallisneria', 'utricularia'], species) AS o FROM sets),
pairs AS (
  SELECT a.region, a.species AS species_a, b.species AS species_b, count(*) AS n_groups
  FROM ords a JOIN ords b ON a.region = b.region AND a.site IS NOT DISTINCT FROM b.site
                         AND a.display_date IS NOT DISTINCT FROM b.display_date AND a.o < b.o
  GROUP BY a.region, a.species, b.species
),
singles AS (SELECT region, species, count(*) AS n_groups_a FROM ords GROUP BY region, species)
SELECT p.region, p.species_a, p.species_b, p.n_groups, s.n_groups_a
FROM pairs p JOIN singles s ON p.region = s.region AND p.species_a = s.species
