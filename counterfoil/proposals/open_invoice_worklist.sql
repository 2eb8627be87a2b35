WITH proposals AS (
    SELECT 1 AS precedence, 'correct_tax_id' AS action, entry_id, line_id FROM wrong_tax_id_matches
    UNION ALL SELECT 2, 'accept_split', entry_id, line_id FROM split_booking_matches
    UNION ALL SELECT 3, 'accept_lump', entry_id, line_id FROM lump_booking_matches
    UNION ALL SELECT 4, 'correct_date_or_amount', entry_id, line_id FROM tolerance_matches
    UNION ALL SELECT 5, 'correct_number', entry_id, line_id FROM mistyped_number_matches
    UNION ALL SELECT 6, 'compare_same_amount', entry_id, line_id FROM nearest_date_matches WHERE line_id IS NOT NULL
), leads AS (
    SELECT precedence, action, 'ledger' AS feed, entry_id AS row_id, line_id AS counterpart_id FROM proposals
    UNION ALL
    SELECT precedence, action, 'portal', line_id, entry_id FROM proposals
    UNION ALL
    SELECT 0, 'accept_dropped_counterpart', o.feed, o.row_id, c.row_id
    FROM open_invoices o JOIN clean_rows c USING (gstin, number, invoice_date, total)
    WHERE c.feed <> o.feed AND number NOT IN ('', 'None')
), best AS (
    SELECT feed, row_id, action, min(counterpart_id) AS counterpart_id, count(*) AS counterparts
    FROM leads GROUP BY feed, row_id, precedence, action
    QUALIFY precedence = min(precedence) OVER (PARTITION BY feed, row_id)
)
SELECT feed, row_id, gstin, number, invoice_date, total,
       coalesce(action, CASE feed WHEN 'ledger' THEN 'chase_supplier' ELSE 'find_bill' END) AS action,
       counterpart_id, coalesce(counterparts, 0) AS counterparts
FROM open_invoices LEFT JOIN best USING (feed, row_id)
