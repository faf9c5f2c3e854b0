-- range() adds each step to the previous value, and leaves out the end.
SELECT customer_id, date_part, place - 1 AS step_no, CAST(moment AS DATE) AS series_date
FROM customer_accounts,
     (VALUES ('day', INTERVAL 90 DAY), ('month', INTERVAL 1 MONTH), ('year', INTERVAL 1 YEAR))
         AS cycles(date_part, step),
     unnest(range(account_opened_date, DATE '2017-01-01', step)) WITH ORDINALITY AS series(moment, place)
