-- Display label of every region code in the rows or the registry; first match of each rewrite.
SELECT region,
       regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
         region, '_', ' C'), 'A1', 'A-1'), 'A2', 'A-2'), 'A34', 'A-34'), 'A5', 'A-56') AS cell_name
FROM (SELECT region FROM sav_records UNION SELECT region FROM cell_registry)
WHERE region IS NOT NULL
