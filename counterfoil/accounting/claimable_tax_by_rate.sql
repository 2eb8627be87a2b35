WITH latest AS (
    SELECT * FROM typed_lines
    QUALIFY row_number() OVER (
        PARTITION BY gstin, number, invoice_date, total, rate ORDER BY received_at DESC, line_id DESC
    ) = 1
), reported AS (
    SELECT gstin, number, invoice_date, total, line_id IN (SELECT line_id FROM current_pairs) AS booked
    FROM upsert_portal_invoices
)
SELECT date_trunc('month', invoice_date)::DATE AS month_start, rate, count(*) AS line_count,
       count(*) - count(taxable + tax) AS unreadable_lines, coalesce(sum(taxable), 0) AS taxable_total,
       coalesce(sum(tax) FILTER (booked), 0) AS claimable_tax,
       coalesce(sum(tax) FILTER (NOT booked), 0) AS unbooked_tax
FROM latest JOIN reported USING (gstin, number, invoice_date, total)
GROUP BY month_start, rate
