SELECT * FROM all_invoices
WHERE gst_invoice_number IS NULL OR (tally_invoice_number IS NULL AND length(gst_invoice_number) <= 15)
