WITH dated AS (
    SELECT *, date_trunc('month', invoice_date)::DATE AS month FROM clean_rows WHERE gstin NOT IN ('', 'None')
), silent AS (
    SELECT gstin, month,
           year(month) * 12 + month(month) - row_number() OVER (PARTITION BY gstin ORDER BY month) AS streak
    FROM dated GROUP BY gstin, month HAVING bool_and(feed = 'ledger')
), streaks AS (
    SELECT gstin, min(month) AS first_month, max(month) AS last_month, count(DISTINCT month) AS month_count,
           count(DISTINCT invoice_number) AS invoice_count
    FROM silent JOIN dated USING (gstin, month) GROUP BY gstin, streak
)
SELECT *, EXISTS (SELECT 1 FROM dated d
                  WHERE d.feed = 'portal' AND d.gstin = s.gstin AND d.month > s.last_month) AS resumed
FROM streaks s WHERE month_count >= 2
