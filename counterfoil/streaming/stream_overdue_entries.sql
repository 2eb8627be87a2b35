WITH confirmed AS (
    SELECT entry_id FROM close_rows
    WHERE amount_gap = 0 AND day_gap = 0 AND portal_received_at <= ledger_received_at + to_hours(60 * 24)
)
SELECT entry_id, gstin, total, received_at + to_hours(60 * 24) AS due_at
FROM clean_ledger_entries ANTI JOIN confirmed USING (entry_id)
WHERE due_at < (SELECT max(received_at) FROM clean_rows)
