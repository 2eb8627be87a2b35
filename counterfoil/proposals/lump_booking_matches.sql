WITH days AS (
    SELECT *, count(*) OVER whole AS invoice_count, sum(total) OVER whole AS invoices_total
    FROM open_invoices WHERE feed = 'portal'
    WINDOW whole AS (PARTITION BY gstin, invoice_date)
)
SELECT p.row_id AS line_id, l.row_id AS entry_id, invoice_count, invoices_total, l.total AS ledger_total
FROM days p JOIN open_invoices l USING (gstin, invoice_date)
WHERE l.feed = 'ledger' AND invoice_count >= 2 AND abs(invoices_total - l.total) <= invoice_count
QUALIFY row_number() OVER (PARTITION BY p.row_id ORDER BY abs(invoices_total - l.total), l.row_id) = 1
