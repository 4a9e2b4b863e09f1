SELECT * FROM staged_cents WHERE order_status = 'DELIVERED'
