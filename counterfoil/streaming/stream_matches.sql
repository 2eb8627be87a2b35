SELECT entry_id, line_id, gstin, total, greatest(ledger_received_at, portal_received_at) AS matched_at
FROM close_rows
WHERE amount_gap = 0 AND day_gap = 0
  AND abs(epoch_us(ledger_received_at) - epoch_us(portal_received_at)) <= 120 * 86400000000
