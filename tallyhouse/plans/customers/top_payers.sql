WITH largest AS (
    SELECT o_custkey FROM orders
    ORDER BY if(isnan(o_totalprice), NULL, o_totalprice) DESC NULLS LAST, o_orderkey
    LIMIT 5
)
SELECT c_custkey AS customer_id, c_name AS customer_name FROM customer SEMI JOIN largest ON o_custkey = c_custkey
