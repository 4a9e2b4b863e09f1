SELECT order_id, item_no, product_id, seller_id, order_date, customer_unique_id, customer_state, category, seller_state,
       amounts[1] / 100 AS price, amounts[2] / 100 AS freight,
       order_value * if(sum(weight) OVER basket = 0, 1 / count(*) OVER basket, weight / sum(weight) OVER basket)
           AS paid_value
FROM (SELECT *, greatest(price_and_freight[1] + price_and_freight[2], 0) AS weight FROM sold_items)
LEFT JOIN seller_states USING (seller_id)
WINDOW basket AS (PARTITION BY order_id)
