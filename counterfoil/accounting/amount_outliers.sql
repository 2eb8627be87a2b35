WITH centred AS (
    SELECT entry_id, gstin, total, median(total) OVER (PARTITION BY gstin) AS median_total
    FROM dedup_ledger WHERE total > 0 AND gstin NOT IN ('', 'None')
    QUALIFY count(*) OVER (PARTITION BY gstin) >= 10
)
SELECT *, median(abs(total - median_total)) OVER (PARTITION BY gstin) AS median_deviation
FROM centred
QUALIFY abs(total - median_total) > 10 * greatest(median_deviation, 1)
