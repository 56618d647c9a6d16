-- Start, end, length and display month of each registered survey, flagging shared months.
WITH kept AS (
  SELECT DISTINCT record_id, region, survey_number, CAST(timezone('UTC', date) AS DATE) AS d
  FROM sav_records
  WHERE (sav_status IS NULL OR NOT contains(lower(sav_status), 'not visited')) AND region IN (SELECT region FROM cell_registry) AND lat_dd IS NOT NULL AND lat_dd <> '<Null>'
    AND survey_number IS NOT NULL AND date IS NOT NULL
),
c AS (SELECT region, survey_number, min(d) AS first_date, max(d) AS last_date FROM kept GROUP BY region, survey_number)
SELECT region, survey_number, first_date, last_date, CAST(last_date - first_date + 1 AS INTEGER) AS days,
       strftime(first_date, '%Y %b') AS display_date,
       count(*) OVER (PARTITION BY region, strftime(first_date, '%Y %b')) > 1 AS shares_month
FROM c
