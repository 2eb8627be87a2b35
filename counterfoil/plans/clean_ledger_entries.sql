SELECT entry_id, supplier, gstin, invoice_number, number, invoice_date, net, total, received_at
FROM typed_entries
WHERE invoice_date IS NOT NULL AND net IS NOT NULL AND total IS NOT NULL
