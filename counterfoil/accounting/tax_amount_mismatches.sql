SELECT m.entry_id, m.line_id, l.gstin, l.total - l.net AS ledger_tax, r.tax_total AS portal_tax,
       ledger_tax - portal_tax AS tax_gap
FROM matched_pairs m
JOIN dedup_ledger l ON l.entry_id = m.entry_id
JOIN rate_line_check r
  ON r.gstin = l.gstin AND r.number = m.portal_number AND r.invoice_date = l.invoice_date AND r.total = l.total
WHERE abs(tax_gap) > r.rate_count + 1
