SELECT order_value_tier AS current_tier, trial_tier, count(*) AS order_rows, sum(cents) / 100 AS revenue
FROM trial_tiers
GROUP BY ALL
