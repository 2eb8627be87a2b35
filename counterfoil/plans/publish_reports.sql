WITH details AS (
    SELECT 'Not Matched Invoices' AS report, * FROM invoices_not_matched
    UNION ALL SELECT 'Matched Invoices', * FROM invoices_matched
    UNION ALL SELECT 'All Invoices', * FROM all_invoices
)
SELECT report, rank() OVER (PARTITION BY report ORDER BY coalesce(gst_date, tally_date), gstin) AS position,
       supplier, gstin, tally_gross_total AS ledger_amount, gst_invoice_value AS portal_amount
FROM details
UNION ALL
SELECT 'Not Matched Invoices Stats', position, supplier, gstin,
       tally_invoice_not_matched_total, gst_invoice_not_matched_total
FROM not_matched_invoices_stats
UNION ALL
SELECT 'All Invoices Stats', position, supplier, gstin, all_tally_invoices_total, all_gst_invoices_total
FROM all_invoices_stats
