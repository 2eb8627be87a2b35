WITH totals AS (
    SELECT supplier, gstin, count(tally_date) > 0 AS in_ledger,
           coalesce(sum(tally_gross_total), 0) AS ledger, coalesce(sum(gst_invoice_value), 0) AS portal
    FROM all_invoices GROUP BY supplier, gstin
)
SELECT supplier, gstin, ledger AS all_tally_invoices_total, portal AS all_gst_invoices_total,
       ledger - portal AS tally_diff_gst_value,
       CASE WHEN ledger = 0 THEN 100
            ELSE ((2000 * abs(ledger - portal)::HUGEINT // abs(ledger)::HUGEINT + 1) // 2)::DOUBLE / 10 END AS ptg_diff,
       rank() OVER (ORDER BY CASE WHEN in_ledger THEN ledger ELSE portal END DESC) AS position
FROM totals
