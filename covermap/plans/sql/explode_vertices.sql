-- One row per ring vertex of every feature, in the stored State Plane feet.
WITH rings AS (
  SELECT shape_id, layer, part_id, unnest(rings) AS ring, generate_subscripts(rings, 1) - 1 AS ring_id
  FROM cell_shapes WHERE rings IS NOT NULL
),
verts AS (
  SELECT shape_id, layer, part_id, ring_id, unnest(ring) AS v, generate_subscripts(ring, 1) - 1 AS vertex_seq
  FROM rings WHERE ring IS NOT NULL
)
SELECT shape_id, CAST(ring_id AS INTEGER) AS ring_id, CAST(vertex_seq AS INTEGER) AS vertex_seq, layer, part_id,
       v.x AS x, v.y AS y
FROM verts
