-- Inverse transverse Mercator, Florida East State Plane (GRS 80, US survey feet), as a Krueger
-- series to fourth order; the numbers are that grid's constants: metres per foot, rectifying
-- radius times scale, origin meridian distance, false easting in metres, then the series terms.
-- Mean recorded position of each registered site and whether it lies inside its cell outline
-- (even-odd rule over all rings, points on an edge inside; null without an outline).
WITH rings AS (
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
edges AS (
  SELECT region, lon AS x1, lat AS y1,
         coalesce(lead(lon) OVER w, first_value(lon) OVER w) AS x2,
         coalesce(lead(lat) OVER w, first_value(lat) OVER w) AS y2
  FROM outline
  WINDOW w AS (PARTITION BY region, source, piece, ring_id ORDER BY vertex_seq)
),
positioned AS (
  SELECT DISTINCT record_id, region, site,
         TRY_CAST(regexp_replace(lat_dd, '^\s+|\s+$', '', 'g') AS DOUBLE) AS lat,
         TRY_CAST(regexp_replace(long_dd, '^\s+|\s+$', '', 'g') AS DOUBLE) AS lon
  FROM sav_records WHERE region IN (SELECT region FROM cell_registry)
),
sites AS (
  SELECT region, site, count(*) AS n_rows, avg(lon) AS lon, avg(lat) AS lat
  FROM positioned WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY region, site
),
hits AS (
  SELECT s.region, s.site,
         sum(CASE WHEN (e.y1 > s.lat) <> (e.y2 > s.lat)
                   AND s.lon < e.x1 + (s.lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) THEN 1 ELSE 0 END) AS crossings,
         bool_or((e.x2 - e.x1) * (s.lat - e.y1) - (e.y2 - e.y1) * (s.lon - e.x1) = 0
                 AND s.lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND s.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
  FROM sites s JOIN edges e ON s.region = e.region
  GROUP BY s.region, s.site
)
SELECT s.region, s.site, s.n_rows, s.lon, s.lat,
       CASE WHEN h.region IS NOT NULL THEN h.crossings % 2 = 1 OR h.on_edge END AS inside
FROM sites s LEFT JOIN hits h ON s.region = h.region AND s.site IS NOT DISTINCT FROM h.site
