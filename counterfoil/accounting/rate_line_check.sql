WITH latest AS (
    SELECT * FROM typed_lines WHERE invoice_date IS NOT NULL AND total IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY gstin, number, invoice_date, total, rate ORDER BY received_at DESC, line_id DESC
    ) = 1
)
SELECT gstin, number, invoice_date, total, count(*) AS rate_count,
       CASE WHEN count(taxable + tax) = count(*) THEN sum(taxable) END AS taxable_total,
       CASE WHEN count(taxable + tax) = count(*) THEN sum(tax) END AS tax_total,
       CASE WHEN count(taxable + tax) < count(*) THEN 'unreadable'
            WHEN abs(sum(taxable + tax) - total) <= count(*) + 1 THEN 'balanced' ELSE 'differs' END AS status
FROM latest GROUP BY gstin, number, invoice_date, total
