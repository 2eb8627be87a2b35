WITH months AS (
    SELECT gstin, date_trunc('month', coalesce(gst_date, tally_date))::DATE AS month_start,
           coalesce(sum(tally_gross_total), 0) AS ledger_total, coalesce(sum(gst_invoice_value), 0) AS portal_total
    FROM all_invoices GROUP BY ALL
), gaps AS (
    SELECT *, ledger_total - portal_total AS gap FROM months
)
SELECT m.*, sum(e.gap) AS running_gap,
       sum(e.gap) FILTER (date_diff('month', e.month_start, m.month_start) <= 2) AS three_month_gap
FROM gaps m JOIN gaps e ON e.gstin = m.gstin AND e.month_start <= m.month_start
GROUP BY ALL
