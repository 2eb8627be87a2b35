-- Both feeds' deduplicated invoices, with the number of pairs that each is in and when the first was complete.
WITH memberships AS (
    SELECT 'ledger' AS feed, entry_id AS row_id, ledger_received_at, portal_received_at FROM matched_pairs
    UNION ALL
    SELECT 'portal', line_id, ledger_received_at, portal_received_at FROM matched_pairs
), paired AS (
    SELECT feed, row_id, count(*) AS pair_count, min(greatest(ledger_received_at, portal_received_at)) AS cleared_at
    FROM memberships GROUP BY feed, row_id
), survivors AS (
    SELECT 'ledger' AS feed, entry_id AS row_id FROM dedup_ledger
    UNION ALL
    SELECT 'portal', line_id FROM dedup_portal
)
SELECT r.*, coalesce(pair_count, 0) AS pair_count, cleared_at
FROM clean_rows r JOIN survivors USING (feed, row_id) LEFT JOIN paired USING (feed, row_id)
