SELECT * EXCLUDE (cents) FROM counted_orders
