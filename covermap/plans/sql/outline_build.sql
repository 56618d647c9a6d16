-- Inverse transverse Mercator, Florida East State Plane (GRS 80, US survey feet), as a Krueger
-- series to fourth order; the numbers are that grid's constants: metres per foot, rectifying
-- radius times scale, origin meridian distance, false easting in metres, then the series terms.
-- Outline vertices in feet converted to longitude and latitude, rings kept apart.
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
)
SELECT shape_id, CAST(ring_id AS INTEGER) AS ring_id, CAST(vertex_seq AS INTEGER) AS vertex_seq, layer, part_id, lon, lat
FROM projected
