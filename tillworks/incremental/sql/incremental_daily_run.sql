WITH first_run AS (SELECT TIMESTAMP '2024-06-29 06:00:00' AS as_of, as_of AS taken_by),
second_run AS (SELECT TIMESTAMP '2024-06-30 06:00:00' AS as_of, as_of AS taken_by),
last_run AS (SELECT TIMESTAMP '2024-07-08 06:00:00' AS as_of, 'infinity'::TIMESTAMP AS taken_by)
SELECT * FROM run_summary(this_run := first_run)
UNION ALL SELECT * FROM run_summary(this_run := second_run)
UNION ALL SELECT * FROM run_summary(this_run := last_run)
