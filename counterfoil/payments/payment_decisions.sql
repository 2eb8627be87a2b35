-- The payment run of 1 April 2025, on tables that hold nothing from that day on.
WITH judged AS (
    SELECT entry_id, gstin, invoice_number, invoice_date, least(owed - coalesce(sum(amount), 0), owed) AS outstanding,
           entry_id IN (SELECT entry_id FROM current_pairs JOIN upsert_portal_invoices USING (line_id)) AS confirmed
    FROM owed_bills LEFT JOIN bill_payments USING (gstin, invoice_number)
    GROUP BY entry_id, gstin, invoice_number, invoice_date, owed
), risks AS (
    SELECT gstin, count(*) FILTER (NOT confirmed) / count(*) AS filing_risk
    FROM judged WHERE invoice_date < DATE '2025-04-01' - 60 GROUP BY gstin
)
SELECT entry_id, gstin, invoice_number, outstanding, confirmed, filing_risk,
       CASE WHEN NOT confirmed AND coalesce(filing_risk, 1) >= 0.5 THEN 'hold' ELSE 'pay' END AS decision
FROM judged LEFT JOIN risks USING (gstin)
WHERE outstanding > 1
