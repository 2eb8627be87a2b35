WITH windowed AS (SELECT *, received_day - unnest(range(7))::INT AS window_start FROM typed_rows)
SELECT feed, window_start, count(*) AS row_count, count(*) FILTER (NOT readable) AS unreadable_count,
       count(*) FILTER (readable AND received_day - invoice_date > 90) AS stale_count
FROM windowed GROUP BY feed, window_start
