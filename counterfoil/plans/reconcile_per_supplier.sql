WITH ledger AS (
    SELECT * FROM typed_entries WHERE invoice_date IS NOT NULL AND net IS NOT NULL AND total IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY gstin, invoice_number ORDER BY date, particulars, supplier, value, gross_total, entry_id
    ) = 1
), portal AS (
    SELECT *, (SELECT min(supplier) FROM typed_entries e WHERE e.gstin = t.gstin) AS supplier
    FROM typed_lines t WHERE invoice_date IS NOT NULL AND total IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY gstin, number ORDER BY date, value, line_id) = 1
), pairs AS (
    SELECT * FROM close_rows WHERE amount_gap = 0 AND day_gap = 0 AND line_id IN (SELECT line_id FROM portal)
)
SELECT coalesce(l.supplier, p.supplier) AS supplier, coalesce(l.gstin, p.gstin) AS gstin,
       p.invoice_date AS gst_date, l.invoice_date AS tally_date,
       p.number AS gst_invoice_number, l.number AS tally_invoice_number,
       l.net AS tally_invoice_value, l.total AS tally_gross_total, p.total AS gst_invoice_value
FROM ledger l LEFT JOIN pairs m ON m.entry_id = l.entry_id FULL JOIN portal p ON p.line_id = m.line_id
