-- The measures of the steps staging, mart, tests and publish.
SELECT [(SELECT count(*) FROM stg_orders), count(*), (SELECT count(*) FROM data_test_gate WHERE NOT passed), count(*)]
FROM mart_sales_analytics
