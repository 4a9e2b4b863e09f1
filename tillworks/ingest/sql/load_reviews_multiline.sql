SELECT f[1] AS review_id, f[2] AS order_id, try_cast(f[3] AS INT) AS review_score, f[4] AS review_comment_title,
       f[5] AS review_comment_message, f[6] AS review_creation_date, f[7] AS review_answer_timestamp,
       file_name AS _source_file
FROM loaded_records
WHERE dataset = 'reviews'
