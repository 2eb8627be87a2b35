WITH aged AS (SELECT *, DATE '2025-03-31' - invoice_date AS age FROM open_invoices)
SELECT feed, gstin, count(*) AS invoice_count, min(invoice_date) AS oldest_date,
       coalesce(sum(total) FILTER (age <= 30), 0) AS upto_30,
       coalesce(sum(total) FILTER (age > 30 AND age <= 90), 0) AS upto_90,
       coalesce(sum(total) FILTER (age > 90 AND age <= 180), 0) AS upto_180,
       coalesce(sum(total) FILTER (age > 180), 0) AS over_180
FROM aged GROUP BY feed, gstin
