WITH timed AS (
    SELECT feed, total, date_trunc('month', received_day)::DATE AS arrival,
           date_trunc('month', make_timestamp(epoch_us(cleared_at)))::DATE AS clearing
    FROM invoices
), months AS (
    SELECT unnest(generate_series(min(arrival), max(arrival), INTERVAL 1 MONTH))::DATE AS month_start FROM timed
), grid AS (
    SELECT unnest(['ledger', 'portal']) AS feed, month_start FROM months
), states AS (
    SELECT *, arrival <= month_start AND (clearing IS NULL OR clearing > month_start) AS is_waiting
    FROM grid LEFT JOIN timed USING (feed)
)
SELECT feed, month_start, count(*) FILTER (arrival = month_start) AS arrived,
       count(*) FILTER (clearing = month_start) AS cleared, count(*) FILTER (is_waiting) AS waiting,
       coalesce(sum(total) FILTER (is_waiting), 0) AS waiting_total
FROM states GROUP BY feed, month_start
