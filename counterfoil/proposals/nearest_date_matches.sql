SELECT l.row_id AS entry_id, p.row_id AS line_id, l.invoice_date - p.invoice_date AS day_gap,
       date_trunc('month', l.invoice_date) <> date_trunc('month', p.invoice_date) AS other_month
FROM open_invoices l LEFT JOIN open_invoices p ON p.feed = 'portal' AND p.gstin = l.gstin AND p.total = l.total
WHERE l.feed = 'ledger'
QUALIFY row_number() OVER (PARTITION BY l.row_id ORDER BY abs(day_gap), p.invoice_date, p.row_id) = 1
