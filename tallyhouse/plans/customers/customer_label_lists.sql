SELECT bill_to_customer_id, count(*) AS customer_count,
       string_agg(format('[{}]', customer_id), ',' ORDER BY customer_id) AS id_list,
       string_agg(format('[{}] as [{}]', customer_id, customer_name), ',' ORDER BY customer_id) AS label_list
FROM customer_accounts
GROUP BY bill_to_customer_id
