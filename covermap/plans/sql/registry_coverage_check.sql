-- Region codes of the rows and the registry, reconciled with registry entries and outlines.
WITH r AS (SELECT DISTINCT record_id, region FROM sav_records),
counts AS (SELECT region, count(*) AS n_rows FROM r WHERE region IS NOT NULL GROUP BY region),
codes AS (SELECT region FROM counts UNION SELECT region FROM cell_registry WHERE region IS NOT NULL),
layers AS (SELECT layer FROM outline_points UNION SELECT layer FROM cell_shapes WHERE rings IS NOT NULL),
reg AS (SELECT region, regexp_replace(layer, '^\s+|\s+$', '', 'g') AS layer FROM cell_registry)
SELECT c.region, reg.region IS NOT NULL AS in_registry, coalesce(n.n_rows, 0) AS n_rows,
       CASE WHEN reg.region IS NOT NULL THEN reg.layer IN (SELECT layer FROM layers) END AS has_outline,
       CASE WHEN reg.region IS NULL THEN
         (SELECT min(g.region) FROM cell_registry g
          WHERE g.region = upper(regexp_replace(c.region, '^\s+|\s+$', '', 'g')))
       END AS suggested_region
FROM codes c LEFT JOIN reg ON c.region = reg.region LEFT JOIN counts n ON c.region = n.region
