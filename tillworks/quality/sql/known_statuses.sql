-- The statuses that the order system may report.
SELECT unnest(['CREATED', 'APPROVED', 'INVOICED', 'PROCESSING', 'SHIPPED', 'DELIVERED', 'CANCELED', 'UNAVAILABLE'])
