-- The columns of the five datasets in file order: a width for text, else the number type, and whether required.
SELECT dataset, unnest(names) AS column_name, unnest(range(1, len(names) + 1))::INT AS position, len(names) AS columns,
       unnest(kinds) AS kind, list_contains(required, position) AS is_required
FROM (VALUES
    ('orders',
     ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp', 'order_approved_at',
      'order_delivered_carrier_date', 'order_delivered_customer_date', 'order_estimated_delivery_date'],
     ['50', '50', '20', '30', '30', '30', '30', '30'], [1, 2, 3, 4]),
    ('customers',
     ['customer_id', 'customer_unique_id', 'customer_zip_code', 'customer_city', 'customer_state'],
     ['50', '50', '10', '100', '5'], [1, 2, 4, 5]),
    ('products',
     ['product_id', 'product_category_name', 'product_name_length', 'product_description_length', 'product_photos_qty',
      'product_weight_g', 'product_length_cm', 'product_height_cm', 'product_width_cm'],
     ['50', '100', 'int', 'int', 'int', 'double', 'double', 'double', 'double'], [1, 2]),
    ('payments',
     ['order_id', 'payment_sequential', 'payment_type', 'payment_installments', 'payment_value'],
     ['50', 'int', '30', 'int', 'double'], [1, 3, 5]),
    ('reviews',
     ['review_id', 'order_id', 'review_score', 'review_comment_title', 'review_comment_message',
      'review_creation_date', 'review_answer_timestamp'],
     ['50', '50', 'int', '500', '5000', '30', '30'], [1, 2, 3])
) t(dataset, names, kinds, required)
