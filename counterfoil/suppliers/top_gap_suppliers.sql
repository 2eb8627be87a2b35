WITH gaps AS (
    SELECT date_trunc('month', coalesce(gst_date, tally_date))::DATE AS month_start, gstin,
           coalesce(sum(tally_gross_total), 0) - coalesce(sum(gst_invoice_value), 0) AS gap
    FROM invoices_not_matched GROUP BY ALL
)
SELECT month_start, row_number() OVER widest AS position, gstin, gap,
       sum(abs(gap)) OVER widest / sum(abs(gap)) OVER (PARTITION BY month_start) AS cumulative_share
FROM gaps WHERE gap <> 0
WINDOW widest AS (PARTITION BY month_start ORDER BY abs(gap) DESC, gstin)
QUALIFY position <= 10
