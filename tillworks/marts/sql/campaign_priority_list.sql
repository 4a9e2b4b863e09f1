SELECT customer_unique_id, customer_state, customer_city, customer_segment, rfm_total_score,
       list_position(['CHAMPION', 'CANNOT_LOSE', 'AT_RISK', 'LOYAL_CUSTOMER', 'POTENTIAL_LOYALIST', 'RECENT_CUSTOMER',
                      'PROMISING', 'NEEDS_ATTENTION', 'HIBERNATING'], customer_segment) AS segment_priority,
       rank() OVER (ORDER BY segment_priority, rfm_total_score DESC) AS priority_rank,
       row_number() OVER (
           ORDER BY segment_priority, rfm_total_score DESC, customer_unique_id, customer_state, customer_city
       ) AS list_position
FROM rfm_segments
