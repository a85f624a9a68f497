SELECT transaction_id, transaction_type, sales_order_id, purchase_order_id FROM txn
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY checked_at DESC, row_seq DESC) = 1
