SELECT invoice_number, entry_id, supplier, gstin, number, invoice_date, net, total, received_at
FROM typed_entries
WHERE invoice_date IS NOT NULL AND net IS NOT NULL AND total IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY invoice_number ORDER BY gstin, date, particulars, supplier, value, gross_total, entry_id
) = 1
