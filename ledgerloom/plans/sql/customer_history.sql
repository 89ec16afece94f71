-- Every version of a customer's master data with the time it held.
WITH compared AS (
    SELECT *, upper(customer_id) AS customer_key,
           (customer_name, risk_rating, credit_limit, kyc_status_clean) AS fields,
           lag((customer_name, risk_rating, credit_limit, kyc_status_clean)) OVER arrival AS before,
           row_number() OVER arrival AS record
    FROM silver_customers
    WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL
    WINDOW arrival AS (PARTITION BY upper(customer_id) ORDER BY loaded_at, ingest_seq)
)
SELECT customer_key, row_number() OVER arrival AS version, customer_name, risk_rating, credit_limit, kyc_status_clean,
       loaded_at AS valid_from, lead(loaded_at) OVER arrival AS valid_to
FROM compared
WHERE record = 1 OR fields IS DISTINCT FROM before
WINDOW arrival AS (PARTITION BY customer_key ORDER BY loaded_at, ingest_seq)
