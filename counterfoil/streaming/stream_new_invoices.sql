SELECT DISTINCT gstin, number, invoice_date, total FROM clean_portal_lines
