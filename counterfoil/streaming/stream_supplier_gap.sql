WITH latest AS (
    SELECT * FROM clean_rows
    QUALIFY row_number() OVER (PARTITION BY feed, gstin, invoice_number ORDER BY received_at DESC, row_id DESC) = 1
)
SELECT gstin, count(*) FILTER (feed = 'ledger') AS ledger_invoices,
       count(*) FILTER (feed = 'portal') AS portal_invoices,
       coalesce(sum(total) FILTER (feed = 'ledger'), 0) AS ledger_total,
       coalesce(sum(total) FILTER (feed = 'portal'), 0) AS portal_total, ledger_total - portal_total AS gap
FROM latest GROUP BY gstin
