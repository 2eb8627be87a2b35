-- The readable payments, each under the bill that it is for.
WITH parsed AS (
    SELECT entry_id, paid_at,
           try_cast(regexp_extract(amount,
               '^[\t-\r\x{85}\p{Z}]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\t-\r\x{85}\p{Z}]*$', 1
           ) AS DOUBLE) AS amount
    FROM payments
)
SELECT gstin, invoice_number, make_timestamp(epoch_us(paid_at))::DATE AS paid_on, round_even(amount, 0) AS amount
FROM parsed JOIN clean_ledger_entries USING (entry_id)
WHERE abs(amount) < 1e12
