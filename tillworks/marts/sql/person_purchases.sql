-- The order facts that count as purchases of a known person.
SELECT * FROM counted_orders(stg_orders := order_facts) WHERE customer_unique_id <> ''
