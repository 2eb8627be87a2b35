WITH totals AS (
    SELECT supplier, gstin, coalesce(sum(tally_gross_total), 0) AS ledger, coalesce(sum(gst_invoice_value), 0) AS portal
    FROM invoices_not_matched GROUP BY supplier, gstin
)
SELECT supplier, gstin, ledger AS tally_invoice_not_matched_total, portal AS gst_invoice_not_matched_total,
       ledger - portal AS tally_diff_gst_value,
       CASE WHEN ledger = 0 THEN 100
            ELSE ((2000 * abs(ledger - portal)::HUGEINT // abs(ledger)::HUGEINT + 1) // 2)::DOUBLE / 10 END AS ptg_diff,
       rank() OVER (ORDER BY abs(ledger - portal) DESC, ledger DESC) AS position
FROM totals
