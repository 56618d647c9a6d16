-- First located visit of each registered survey and its 'yyyy Mon' label.
WITH kept AS (
  SELECT DISTINCT record_id, region, survey_number, CAST(timezone('UTC', date) AS DATE) AS d
  FROM sav_records
  WHERE (sav_status IS NULL OR NOT contains(lower(sav_status), 'not visited'))
    AND region IN (SELECT region FROM cell_registry)
    AND lat_dd IS NOT NULL AND lat_dd <> '<Null>'
)
SELECT region, survey_number, first_date, strftime(first_date, '%Y %b') AS display_date, n_rows
FROM (SELECT region, survey_number, CASE WHEN count(d) = count(*) THEN min(d) END AS first_date,
             count(*) AS n_rows
      FROM kept GROUP BY region, survey_number)
