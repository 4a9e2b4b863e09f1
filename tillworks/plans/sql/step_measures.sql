-- The measure of each step of a daily run in which no step is skipped.
SELECT [
    (SELECT ifnull(sum(size_bytes), 0)::BIGINT FROM landing_file_sizes WHERE dataset = 'orders'),
    (SELECT count(DISTINCT (dataset, column_name)) FROM header_names),
    (SELECT count(*) FROM loaded_records)
] || (
    FROM model_measures(
        raw_orders := load_orders_full_refresh, raw_customers := loaded_customers, raw_payments := loaded_payments
    )
) AS measures
