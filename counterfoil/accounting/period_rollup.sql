WITH placed AS (
    SELECT *, date_trunc('month', coalesce(gst_date, tally_date))::DATE AS month_start,
           year(month_start - INTERVAL 3 MONTH) AS fiscal_year,
           coalesce(nullif(regexp_extract(gstin, '^[0-9]{2}'), ''), 'unknown') AS region_code
    FROM all_invoices
)
SELECT CASE WHEN region_code IS NOT NULL THEN 'month_region' WHEN month_start IS NOT NULL THEN 'month'
            WHEN fiscal_year IS NOT NULL THEN 'year' ELSE 'all' END AS grain,
       fiscal_year, month_start, region_code,
       count(*) FILTER (gst_date = tally_date) AS pair_count,
       count(*) FILTER (gst_date IS NULL) AS ledger_only, count(*) FILTER (tally_date IS NULL) AS portal_only,
       count(DISTINCT gstin) AS supplier_count,
       coalesce(sum(tally_gross_total), 0) AS ledger_total, coalesce(sum(gst_invoice_value), 0) AS portal_total
FROM placed GROUP BY ROLLUP (fiscal_year, month_start, region_code) HAVING count(*) > 0
