-- Each bill with what is owed on it after the supplier's credit notes.
SELECT b.*, b.total - abs(coalesce(n.credit_total, 0)) AS owed
FROM latest_entries b LEFT JOIN net_invoice_values n ON n.gstin = b.gstin AND n.number = b.invoice_number
