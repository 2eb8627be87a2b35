WITH folded AS (
    SELECT *, ltrim(upper(regexp_replace(number, '[^A-Za-z0-9]', '', 'g')), '0') AS folded_number
    FROM clean_ledger_entries WHERE gstin NOT IN ('', 'None') AND number <> 'None'
)
SELECT gstin, folded_number, total, count(DISTINCT invoice_number) AS spellings,
       min(invoice_date) AS first_date, max(invoice_date) AS last_date, total * (spellings - 1) AS excess
FROM folded WHERE folded_number <> ''
GROUP BY gstin, folded_number, total HAVING spellings >= 2
