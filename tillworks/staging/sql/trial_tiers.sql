-- Staged orders with their tier under thresholds of 300 and 50.
SELECT *, CASE WHEN order_value >= 300 THEN 'HIGH_VALUE' WHEN order_value >= 50 THEN 'MEDIUM_VALUE'
               WHEN order_value > 0 THEN 'LOW_VALUE' ELSE 'ZERO_VALUE' END AS trial_tier
FROM staged_cents
