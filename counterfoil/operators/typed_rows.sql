-- Both feeds' rows in one list.
SELECT 'ledger' AS feed, entry_id AS row_id, gstin, invoice_number, number, invoice_date, total, received_at,
       received_day, invoice_date IS NOT NULL AND net IS NOT NULL AND total IS NOT NULL AS readable
FROM typed_entries
UNION ALL
SELECT 'portal', line_id, gstin, number, number, invoice_date, total, received_at,
       received_day, invoice_date IS NOT NULL AND total IS NOT NULL
FROM typed_lines
