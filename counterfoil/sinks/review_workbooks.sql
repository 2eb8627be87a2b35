SELECT date_trunc('month', coalesce(gst_date, tally_date))::DATE AS month_start,
       (count(*) + 49999) // 50000 AS workbook_count, count(*) AS row_count,
       count(*) FILTER (invoice_number_mismatch) AS red_rows,
       coalesce(sum(tally_gross_total), 0) AS ledger_total, coalesce(sum(gst_invoice_value), 0) AS portal_total
FROM flag_number_mismatch GROUP BY month_start
