-- Inverse-distance-weighted total cover on a 0.001-degree grid per region and display month,
-- from the dominant-species map points (weights 1 / d^2; a node on points takes their mean).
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
dom AS (
SELECT p.region, p.site, p.display_date, p.survey_number, p.record_id, p.species, p.cover, t.total_cover, p.x, p.y
FROM (
  SELECT *, row_number() OVER (PARTITION BY region, site, display_date
                               ORDER BY cover DESC, species_ord, record_id) AS rn
  FROM pairs WHERE cover IS NOT NULL AND cover <> 0
) p
JOIN totals t ON p.region = t.region AND p.site IS NOT DISTINCT FROM t.site
             AND p.display_date IS NOT DISTINCT FROM t.display_date
WHERE p.rn = 1
),
pts AS (SELECT region, display_date, x, y, total_cover AS v FROM dom WHERE x IS NOT NULL AND y IS NOT NULL),
extent AS (
  SELECT region, display_date, count(*) AS n_points,
         CAST(floor(round(min(x) * 1000, 6)) AS BIGINT) AS kx0, CAST(ceil(round(max(x) * 1000, 6)) AS BIGINT) AS kx1,
         CAST(floor(round(min(y) * 1000, 6)) AS BIGINT) AS ky0, CAST(ceil(round(max(y) * 1000, 6)) AS BIGINT) AS ky1
  FROM pts GROUP BY region, display_date
),
nodes AS (
  SELECT region, display_date, n_points, kx / 1000.0 AS gx, ky / 1000.0 AS gy
  FROM extent, range(kx0, kx1 + 1) AS rx(kx), range(ky0, ky1 + 1) AS ry(ky)
),
weighted AS (
  SELECT n.region, n.display_date, n.gx, n.gy, n.n_points,
         sum(CASE WHEN d2 > 0 THEN p.v / d2 END) AS wv, sum(CASE WHEN d2 > 0 THEN 1 / d2 END) AS w,
         avg(CASE WHEN d2 = 0 THEN p.v END) AS at_node
  FROM nodes n JOIN pts p ON n.region = p.region AND n.display_date IS NOT DISTINCT FROM p.display_date,
       LATERAL (SELECT (n.gx - p.x) * (n.gx - p.x) + (n.gy - p.y) * (n.gy - p.y) AS d2)
  GROUP BY n.region, n.display_date, n.gx, n.gy, n.n_points
)
SELECT region, display_date, gx, gy, n_points, coalesce(at_node, wv / w) AS value FROM weighted
