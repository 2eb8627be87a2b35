SELECT * FROM all_invoices WHERE gst_invoice_number IS NOT NULL AND tally_invoice_number IS NOT NULL
