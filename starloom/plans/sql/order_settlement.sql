WITH o AS (SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY last_updated DESC, checked_at DESC, row_seq DESC) = 1),
t AS (SELECT * FROM txn QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY last_updated DESC, checked_at DESC, row_seq DESC) = 1),
p AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_updated DESC, checked_at DESC, row_seq DESC) = 1)
SELECT o.sales_order_id, o.counterparty_id, o.currency_id,
       (o.units_sold * o.unit_price)::DECIMAL(38,2) AS order_value,
       count(p.payment_id)::BIGINT AS payments,
       coalesce(sum(p.payment_amount), 0)::DECIMAL(38,2) AS billed,
       coalesce(sum(p.payment_amount) FILTER (WHERE p.paid), 0)::DECIMAL(38,2) AS paid,
       (o.units_sold * o.unit_price - coalesce(sum(p.payment_amount) FILTER (WHERE p.paid), 0))::DECIMAL(38,2) AS outstanding
FROM o LEFT JOIN t ON t.sales_order_id = o.sales_order_id
LEFT JOIN p ON p.transaction_id = t.transaction_id AND p.currency_id = o.currency_id
GROUP BY o.sales_order_id, o.counterparty_id, o.currency_id, o.units_sold, o.unit_price
