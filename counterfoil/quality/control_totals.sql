WITH outcomes AS (
    SELECT r.feed, r.row_id, r.total,
           CASE WHEN NOT readable THEN 'unreadable'
                WHEN pair_count IS NULL THEN 'duplicate'
                WHEN pair_count > 0 THEN 'matched'
                WHEN r.feed = 'portal' AND length(r.number) >= 16 THEN 'hidden'
                ELSE 'unmatched' END AS outcome
    FROM typed_rows r LEFT JOIN invoices USING (feed, row_id)
), grid AS (
    SELECT feed, unnest(['unreadable', 'duplicate', 'matched', 'hidden', 'unmatched']) AS outcome
    FROM (VALUES ('ledger'), ('portal')) feeds(feed)
)
SELECT feed, outcome, count(row_id) AS row_count,
       CASE WHEN outcome <> 'unreadable' THEN coalesce(sum(total), 0) END AS total
FROM grid LEFT JOIN outcomes USING (feed, outcome)
GROUP BY feed, outcome
