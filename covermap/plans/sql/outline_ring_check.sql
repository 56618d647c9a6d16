-- Closure, vertex count and signed shoelace area of every outline ring from both sources.
WITH pts AS (
  SELECT 'points' AS source, layer, CAST(piece AS BIGINT) AS id, 0 AS ring_id,
         row_number() OVER (PARTITION BY layer, piece ORDER BY point_order) - 1 AS seq, long AS x, lat AS y
  FROM outline_points
),
rings AS (
  SELECT shape_id, layer, unnest(rings) AS ring, generate_subscripts(rings, 1) - 1 AS ring_id
  FROM cell_shapes WHERE rings IS NOT NULL
),
shp AS (
  SELECT 'shapes' AS source, layer, shape_id AS id, CAST(ring_id AS INTEGER) AS ring_id,
         generate_subscripts(ring, 1) - 1 AS seq, unnest(ring) AS v
  FROM rings WHERE ring IS NOT NULL
),
verts AS (
  SELECT source, layer, id, ring_id, seq, x, y FROM pts
  UNION ALL SELECT source, layer, id, ring_id, seq, v.x, v.y FROM shp
),
e AS (
  SELECT *, lead(x) OVER w AS nx, lead(y) OVER w AS ny,
         first_value(x) OVER w2 AS fx, first_value(y) OVER w2 AS fy
  FROM verts
  WINDOW w AS (PARTITION BY source, layer, id, ring_id ORDER BY seq),
         w2 AS (PARTITION BY source, layer, id, ring_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
a AS (
  SELECT source, layer, id, ring_id, count(*) AS n_vertices,
         arg_min(x, seq) AS x0, arg_min(y, seq) AS y0, arg_max(x, seq) AS x1, arg_max(y, seq) AS y1,
         sum(CASE WHEN nx IS NOT NULL THEN x * ny - nx * y ELSE x * fy - fx * y END) / 2 AS signed_area
  FROM e GROUP BY source, layer, id, ring_id
)
SELECT source, layer, id, CAST(ring_id AS INTEGER) AS ring_id, n_vertices, x0 = x1 AND y0 = y1 AS closed, signed_area,
       CASE WHEN signed_area > 0 THEN 'ccw' WHEN signed_area < 0 THEN 'cw' ELSE 'flat' END AS orientation
FROM a
