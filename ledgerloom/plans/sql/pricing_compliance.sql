-- Valid sales over their product's most lenient discount limit or under its smallest quantity.
WITH limits AS (
    SELECT upper(product_name) AS product_key, min(min_qty)::BIGINT AS min_qty, max(max_discount_pct) AS max_discount_pct
    FROM silver_pricing WHERE product_name <> '' GROUP BY 1
)
SELECT transaction_id, product_name, qty_clean::BIGINT AS qty, min_qty, discount_pct_clean AS discount_pct, max_discount_pct,
       coalesce(qty_clean < min_qty, false) AS under_quantity, coalesce(discount_pct_clean > max_discount_pct, false) AS over_discount
FROM silver_sales JOIN limits ON upper(product_name) = product_key
WHERE record_status = 'VALID' AND (qty_clean < min_qty OR discount_pct_clean > max_discount_pct)
