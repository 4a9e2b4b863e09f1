WITH steps AS (
    SELECT unnest(range(1, 8))::INT AS step_no, unnest(measures) AS measured,
           unnest(['check_files', 'catalog', 'load', 'staging', 'mart', 'tests', 'publish']) AS step,
           CASE WHEN measures[1] < 104858 THEN 1
                WHEN NOT EXISTS (FROM load_orders_full_refresh(csv_records := landed_records)) THEN 3
                WHEN measures[6] > 0 THEN 6
                ELSE 8 END AS failing_step
    FROM step_measures(csv_records := landed_records)
)
SELECT step_no, step, ['success', 'failed', 'skipped'][2 + sign(step_no - failing_step)] AS status,
       if(step_no > failing_step, NULL, measured) AS measure
FROM steps
