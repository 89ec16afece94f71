-- Net sales of every fiscal month as known at the end of each load month, from all Silver sales.
WITH months AS (
    SELECT DISTINCT date_trunc('month', loaded_at)::DATE AS report_month FROM silver_sales
),
known AS (
    SELECT months.report_month, s.*,
           row_number() OVER (PARTITION BY months.report_month, upper(s.transaction_id) ORDER BY s.ingest_seq) AS copy
    FROM months JOIN silver_sales s ON s.loaded_at < months.report_month + INTERVAL 1 MONTH
    WHERE s.transaction_id IS NOT NULL
)
SELECT report_month,
       'FY' || (year(txn_date) + (month(txn_date) >= 4)::INT) AS FiscalYear,
       ((month(txn_date) + 8) % 12 + 1)::INT AS FiscalMonthNum,
       count(*) AS transactions,
       sum(net_amount_clean)::DECIMAL(28, 2) AS total_net_sales
FROM known
WHERE copy = 1 AND customer_id IS NOT NULL AND invoice_no IS NOT NULL AND txn_date IS NOT NULL
GROUP BY ALL
