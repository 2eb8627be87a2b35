WITH details AS (
    SELECT 1 AS sheet_no, *, false AS red FROM invoices_not_matched
    UNION ALL SELECT 3, *, false FROM invoices_matched
    UNION ALL SELECT 4, * FROM flag_number_mismatch
), summaries(sheet_no, supplier, gstin, ledger, portal, gap, share, position) AS (
    SELECT 2, * FROM not_matched_invoices_stats UNION ALL SELECT 5, * FROM all_invoices_stats
), paged AS (
    SELECT sheet_no, red, tally_gross_total AS ledger, gst_invoice_value AS portal,
           (row_number() OVER (
               PARTITION BY sheet_no
               ORDER BY coalesce(gst_date, tally_date), gstin, supplier, gst_date, tally_date, gst_invoice_number,
                        tally_invoice_number, tally_invoice_value, tally_gross_total, gst_invoice_value
           ) + 4999) // 5000 AS workbook_no
    FROM details
    UNION ALL
    SELECT sheet_no, false, ledger, portal,
           (row_number() OVER (PARTITION BY sheet_no ORDER BY position, supplier, gstin) + 4999) // 5000
    FROM summaries
), sheets(sheet_no, title, totals) AS (
    VALUES (1, 'Not Matched Invoices', NULL),
           (2, 'Not Matched Invoices Stats', 'tally_invoice_not_matched_total,gst_invoice_not_matched_total'),
           (3, 'Matched Invoices', NULL), (4, 'All Invoices', NULL),
           (5, 'All Invoices Stats', 'all_tally_invoices_total,all_gst_invoices_total')
)
SELECT workbook_no, sheet_no::BIGINT AS sheet_no, title,
       'supplier,gstin,' || coalesce(
           totals || ',tally_diff_gst_value,ptg_diff',
           'gst_date,tally_date,gst_invoice_number,tally_invoice_number,'
           || 'tally_invoice_value,tally_gross_total,gst_invoice_value'
       ) AS header,
       count(red) AS row_count, count(*) FILTER (red) AS red_rows,
       coalesce(sum(ledger), 0) AS ledger_total, coalesce(sum(portal), 0) AS portal_total
FROM (SELECT * FROM sheets, (SELECT workbook_no FROM paged UNION SELECT 1)) LEFT JOIN paged USING (workbook_no, sheet_no)
GROUP BY workbook_no, sheet_no, title, totals
