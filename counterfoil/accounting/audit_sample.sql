WITH laid_out AS (
    SELECT *, abs(total)::BIGINT AS units, sum(units) OVER (ORDER BY invoice_date, row_id) AS running
    FROM invoices WHERE feed = 'ledger' AND pair_count > 0
)
SELECT row_id AS entry_id, gstin, total, running::DOUBLE AS running_amount,
       (running // 1000000 - (running - units) // 1000000)::BIGINT AS hits
FROM laid_out WHERE hits > 0
