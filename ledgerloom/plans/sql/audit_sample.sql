-- Valid sales that hold one of 200 evenly spaced rupees of all net sales, laid end to end by arrival.
WITH laid AS (
    SELECT transaction_id, net_amount_clean AS net_amount, coalesce(net_amount_clean, 0)::DECIMAL(28, 2) AS amount,
           sum(coalesce(net_amount_clean, 0)) OVER (ORDER BY ingest_seq)::DECIMAL(28, 2) AS running_total
    FROM silver_sales WHERE record_status = 'VALID'
),
points AS (
    -- 400 times the position of each point, which is a whole number of totals.
    SELECT (2 * k - 1) * total AS position FROM range(1, 201) r(k), (SELECT sum(amount)::DECIMAL(28, 2) AS total FROM laid)
)
SELECT transaction_id, net_amount, running_total, count(*) AS selections
FROM laid JOIN points ON position > 400 * (running_total - amount) AND position <= 400 * running_total
GROUP BY ALL
