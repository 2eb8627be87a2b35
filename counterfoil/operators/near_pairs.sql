-- The close rows that both survive deduplication.
SELECT * FROM close_rows
WHERE entry_id IN (SELECT entry_id FROM dedup_ledger) AND line_id IN (SELECT line_id FROM dedup_portal)
