SELECT line_id, gstin, number, invoice_date, total, received_at
FROM typed_lines
WHERE invoice_date IS NOT NULL AND total IS NOT NULL
