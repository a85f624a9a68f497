WITH rows AS (SELECT DISTINCT sales_order_id, checked_at, row_seq, agreed_delivery_date, agreed_payment_date FROM sales_order),
pairs AS (
  SELECT sales_order_id, checked_at, row_seq, 'agreed_delivery_date' AS column_name, agreed_delivery_date AS raw_value FROM rows
  UNION ALL
  SELECT sales_order_id, checked_at, row_seq, 'agreed_payment_date', agreed_payment_date FROM rows)
SELECT * FROM pairs
WHERE raw_value IS NOT NULL AND NOT coalesce(
  regexp_full_match(trim(raw_value), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_cast(trim(raw_value) AS DATE) IS NOT NULL, false)
