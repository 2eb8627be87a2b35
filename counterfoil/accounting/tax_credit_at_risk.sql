WITH years AS (
    SELECT year(invoice_date - INTERVAL 3 MONTH) AS fiscal_year, gstin, sum(total - net) AS booked_tax,
           coalesce(sum(total - net) FILTER (entry_id IN (SELECT entry_id FROM matched_pairs)), 0) AS supported_tax
    FROM dedup_ledger GROUP BY fiscal_year, gstin
)
SELECT *, booked_tax - supported_tax AS tax_at_risk,
       sum(tax_at_risk) OVER (PARTITION BY fiscal_year ORDER BY tax_at_risk DESC, gstin) AS running_risk
FROM years
