WITH marked AS (
    SELECT *, feed = 'portal' AND length(number) >= 16 AS hidden,
           CASE feed WHEN 'ledger' THEN total ELSE -total END AS gap
    FROM open_invoices
)
SELECT gstin, count(*) FILTER (hidden) AS hidden_invoices, sum(total) FILTER (hidden) AS hidden_total,
       coalesce(sum(gap) FILTER (NOT hidden), 0) AS reported_gap, sum(gap) AS full_gap
FROM marked GROUP BY gstin HAVING bool_or(hidden)
