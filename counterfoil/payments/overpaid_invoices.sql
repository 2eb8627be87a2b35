WITH amounts AS (
    SELECT gstin, number, total AS booked, coalesce(sum(amount), 0) AS paid
    FROM latest_entries LEFT JOIN bill_payments USING (gstin, invoice_number)
    GROUP BY entry_id, gstin, number, total
    UNION ALL BY NAME
    SELECT gstin, number, total AS invoiced, net_total AS billed FROM net_invoice_values WHERE kind = 'invoice'
), sums AS (
    SELECT gstin, ltrim(upper(regexp_replace(number, '[^A-Za-z0-9]', '', 'g')), '0') AS folded_number,
           count(booked) AS bill_count, sum(booked) AS booked, sum(paid) AS paid,
           sum(invoiced) AS invoiced, sum(billed) AS billed
    FROM amounts WHERE gstin NOT IN ('', 'None') AND number <> 'None'
    GROUP BY gstin, folded_number
)
SELECT *, paid - greatest(billed, 0) AS excess,
       CASE WHEN paid > booked + 5 THEN 'paid_above_booking' WHEN booked > invoiced + 5 THEN 'booked_above_invoice'
            WHEN billed < invoiced THEN 'credit_not_taken' ELSE 'other' END AS cause
FROM sums
WHERE folded_number <> '' AND billed IS NOT NULL AND excess > 5
