-- Inverse transverse Mercator, Florida East State Plane (GRS 80, US survey feet), as a Krueger
-- series to fourth order; the numbers are that grid's constants: metres per foot, rectifying
-- radius times scale, origin meridian distance, false easting in metres, then the series terms.
-- Each region's outline repeated for every map facet (null vertex columns when it has none).
WITH f_dom AS (
WITH f_kept AS (
  SELECT DISTINCT record_id, region, site, survey_number, CAST(timezone('UTC', date) AS DATE) AS d, lat_dd, long_dd,
         chara, ceratophyllum, hydrilla, najas_guadalupensis, najas_marina, potamogeton, vallisneria, utricularia
  FROM sav_records
  WHERE (sav_status IS NULL OR NOT contains(lower(sav_status), 'not visited'))
    AND region IN (SELECT region FROM cell_registry)
    AND lat_dd IS NOT NULL AND lat_dd <> '<Null>'
),
f_surveys AS (
  SELECT region, survey_number, CASE WHEN count(d) = count(*) THEN min(d) END AS first_date
  FROM f_kept GROUP BY region, survey_number
),
f_labelled AS (
  SELECT k.*, s.first_date, strftime(s.first_date, '%Y %b') AS display_date,
         CAST(round_even(TRY_CAST(regexp_replace(k.long_dd, '^\s+|\s+$', '', 'g') AS DECIMAL(18, 8)), 3) AS DOUBLE) AS x,
         CAST(round_even(TRY_CAST(regexp_replace(k.lat_dd, '^\s+|\s+$', '', 'g') AS DECIMAL(18, 8)), 3) AS DOUBLE) AS y,
         coalesce(chara, 0) + coalesce(ceratophyllum, 0) + coalesce(hydrilla, 0) + coalesce(najas_guadalupensis, 0)
         + coalesce(najas_marina, 0) + coalesce(potamogeton, 0) + coalesce(vallisneria, 0)
         + coalesce(utricularia, 0) AS row_total
  FROM f_kept k JOIN f_surveys s ON k.region = s.region AND k.survey_number IS NOT DISTINCT FROM s.survey_number
),
f_pairs AS (
  SELECT region, site, display_date, survey_number, record_id, x, y, species,
         CAST(list_position(['chara', 'ceratophyllum', 'hydrilla', 'najas_guadalupensis', 'najas_marina',
                             'potamogeton', 'vallisneria', 'utricularia'], species) - 1 AS INTEGER) AS species_ord,
         cover
  FROM f_labelled UNPIVOT INCLUDE NULLS (cover FOR species IN (chara, ceratophyllum, hydrilla, najas_guadalupensis,
                                                            najas_marina, potamogeton, vallisneria, utricularia))
),
f_totals AS (
  SELECT region, site, display_date, sum(row_total) AS total_cover FROM f_labelled GROUP BY region, site, display_date
)
SELECT p.region, p.site, p.display_date, p.survey_number, p.record_id, p.species, p.cover, t.total_cover, p.x, p.y
FROM (
  SELECT *, row_number() OVER (PARTITION BY region, site, display_date
                               ORDER BY cover DESC, species_ord, record_id) AS rn
  FROM f_pairs WHERE cover IS NOT NULL AND cover <> 0
) p
JOIN f_totals t ON p.region = t.region AND p.site IS NOT DISTINCT FROM t.site
             AND p.display_date IS NOT DISTINCT FROM t.display_date
WHERE p.rn = 1
),
f_codom AS (
WITH f_kept AS (
  SELECT DISTINCT record_id, region, site, survey_number, CAST(timezone('UTC', date) AS DATE) AS d, lat_dd, long_dd,
         chara, ceratophyllum, hydrilla, najas_guadalupensis, najas_marina, potamogeton, vallisneria, utricularia
  FROM sav_records
  WHERE (sav_status IS NULL OR NOT contains(lower(sav_status), 'not visited'))
    AND region IN (SELECT region FROM cell_registry)
    AND lat_dd IS NOT NULL AND lat_dd <> '<Null>'
),
f_surveys AS (
  SELECT region, survey_number, CASE WHEN count(d) = count(*) THEN min(d) END AS first_date
  FROM f_kept GROUP BY region, survey_number
),
f_labelled AS (
  SELECT k.*, s.first_date, strftime(s.first_date, '%Y %b') AS display_date,
         CAST(round_even(TRY_CAST(regexp_replace(k.long_dd, '^\s+|\s+$', '', 'g') AS DECIMAL(18, 8)), 3) AS DOUBLE) AS x,
         CAST(round_even(TRY_CAST(regexp_replace(k.lat_dd, '^\s+|\s+$', '', 'g') AS DECIMAL(18, 8)), 3) AS DOUBLE) AS y,
         coalesce(chara, 0) + coalesce(ceratophyllum, 0) + coalesce(hydrilla, 0) + coalesce(najas_guadalupensis, 0)
         + coalesce(najas_marina, 0) + coalesce(potamogeton, 0) + coalesce(vallisneria, 0)
         + coalesce(utricularia, 0) AS row_total
  FROM f_kept k JOIN f_surveys s ON k.region = s.region AND k.survey_number IS NOT DISTINCT FROM s.survey_number
),
f_pairs AS (
  SELECT region, site, display_date, survey_number, record_id, x, y, species,
         CAST(list_position(['chara', 'ceratophyllum', 'hydrilla', 'najas_guadalupensis', 'najas_marina',
                             'potamogeton', 'vallisneria', 'utricularia'], species) - 1 AS INTEGER) AS species_ord,
         cover
  FROM f_labelled UNPIVOT INCLUDE NULLS (cover FOR species IN (chara, ceratophyllum, hydrilla, najas_guadalupensis,
                                                            najas_marina, potamogeton, vallisneria, utricularia))
),
f_totals AS (
  SELECT region, site, display_date, sum(row_total) AS total_cover FROM f_labelled GROUP BY region, site, display_date
),
f_tops AS (
  SELECT region, site, display_date, max(CASE WHEN cover <> 0 THEN cover END) AS top
  FROM f_pairs GROUP BY region, site, display_date
),
f_kept_pairs AS (
  SELECT p.*, CASE WHEN t.top IS NULL THEN NULL ELSE p.cover END AS kept_cover,
         row_number() OVER (PARTITION BY p.region, p.site, p.display_date ORDER BY p.species_ord, p.record_id) AS first_rn,
         t.top
  FROM f_pairs p JOIN f_tops t ON p.region = t.region AND p.site IS NOT DISTINCT FROM t.site
                          AND p.display_date IS NOT DISTINCT FROM t.display_date
),
f_chosen AS (
  SELECT * FROM f_kept_pairs WHERE (top IS NOT NULL AND cover = top) OR (top IS NULL AND first_rn = 1)
),
f_ranked AS (
  SELECT *, count(*) OVER (PARTITION BY region, site, display_date) AS n_tied,
         row_number() OVER (PARTITION BY region, site, display_date ORDER BY species_ord, record_id) AS tie_pos
  FROM f_chosen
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
FROM f_ranked r JOIN f_totals t ON r.region = t.region AND r.site IS NOT DISTINCT FROM t.site
                           AND r.display_date IS NOT DISTINCT FROM t.display_date
),
f_orders AS (
  SELECT region, display_date,
         CAST(dense_rank() OVER (PARTITION BY region ORDER BY display_date IS NULL, avg_s ASC NULLS LAST, display_date)
              AS INTEGER) AS facet_order
  FROM (SELECT region, display_date, avg(survey_number) AS avg_s FROM f_codom c
        WHERE EXISTS (SELECT 1 FROM f_dom d WHERE d.region = c.region AND d.display_date IS NOT DISTINCT FROM c.display_date)
        GROUP BY region, display_date)
),
facets AS (
SELECT f.region, f.display_date, f.survey_number, o.facet_order
FROM (SELECT DISTINCT region, display_date, survey_number FROM f_dom) f
LEFT JOIN f_orders o ON f.region = o.region AND f.display_date IS NOT DISTINCT FROM o.display_date
),
rings AS (
  SELECT shape_id, layer, part_id, unnest(rings) AS ring, generate_subscripts(rings, 1) - 1 AS ring_id
  FROM cell_shapes WHERE rings IS NOT NULL
),
src AS (
  SELECT shape_id, layer, part_id, ring_id, generate_subscripts(ring, 1) - 1 AS vertex_seq, unnest(ring).x AS x,
         unnest(ring).y AS y
  FROM rings WHERE ring IS NOT NULL
),
xi AS (
  SELECT *, (y * 0.3048006096012192) / 6367074.589938944 + 0.42280806703986606 AS xi, (x * 0.3048006096012192 - 199999.99999999994) / 6367074.589938944 AS eta FROM src
),
primed AS (
  SELECT *,
    xi - 0.000837732168164144 * sin(2 * xi) * cosh(2 * eta) - 5.905869626082731e-08 * sin(4 * xi) * cosh(4 * eta)
       - 1.6734889049883464e-10 * sin(6 * xi) * cosh(6 * eta) - 2.1677378055967573e-13 * sin(8 * xi) * cosh(8 * eta) AS xp,
    eta - 0.000837732168164144 * cos(2 * xi) * sinh(2 * eta) - 5.905869626082731e-08 * cos(4 * xi) * sinh(4 * eta)
       - 1.6734889049883464e-10 * cos(6 * xi) * sinh(6 * eta) - 2.1677378055967573e-13 * cos(8 * xi) * sinh(8 * eta) AS ep
  FROM xi
),
chi AS (SELECT *, asin(sin(xp) / cosh(ep)) AS chi FROM primed),
projected AS (
  SELECT *,
    degrees(atan2(sinh(ep), cos(xp))) + -81.0 AS lon,
    degrees(chi + 0.0033565514855966932 * sin(2 * chi) + 6.571873148458866e-06 * sin(4 * chi) + 1.7646564264542834e-08 * sin(6 * chi)
            + 5.400482187759887e-11 * sin(8 * chi)) AS lat
  FROM chi
),
reg AS (SELECT region, regexp_replace(layer, '^\s+|\s+$', '', 'g') AS layer FROM cell_registry),
verts AS (
  SELECT layer, 'points' AS source, piece, 0 AS ring_id,
         CAST(rank() OVER (PARTITION BY layer, piece ORDER BY point_order) - 1 AS INTEGER) AS vertex_seq,
         long AS lon, lat
  FROM outline_points
  UNION ALL
  SELECT layer, 'shapes', part_id, CAST(ring_id AS INTEGER), CAST(vertex_seq AS INTEGER), lon, lat FROM projected
),
outline AS (
SELECT r.region, r.layer, v.source, v.piece, v.ring_id, v.vertex_seq, v.lon, v.lat
FROM reg r JOIN verts v ON r.layer = v.layer
),
outlined AS (
  SELECT f.region, f.display_date, f.survey_number, f.facet_order, o.piece, o.ring_id, o.vertex_seq, o.lon, o.lat
  FROM facets f LEFT JOIN outline o ON f.region = o.region
)
SELECT * FROM outlined
