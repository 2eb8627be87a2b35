SELECT coalesce(l.supplier, p.supplier) AS supplier, coalesce(l.gstin, p.gstin) AS gstin,
       p.invoice_date AS gst_date, l.invoice_date AS tally_date,
       p.number AS gst_invoice_number, l.number AS tally_invoice_number,
       l.net AS tally_invoice_value, l.total AS tally_gross_total, p.total AS gst_invoice_value
FROM dedup_ledger l
LEFT JOIN matched_pairs m ON m.entry_id = l.entry_id
FULL JOIN dedup_portal p ON p.line_id = m.line_id
