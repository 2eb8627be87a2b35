WITH numbered AS (SELECT *, tally_invoice_number AS t, gst_invoice_number AS g FROM all_invoices)
SELECT * EXCLUDE (t, g),
       NOT coalesce(t <> '' AND g <> '' AND (
           ltrim(regexp_extract(t, '^[^/]*'), '0') = ltrim(regexp_extract(g, '^[^/]*'), '0')
           OR ltrim(regexp_replace(t, '^[^/]*/', ''), '0') = ltrim(regexp_replace(g, '^[^/]*/', ''), '0')
           OR contains(t, g)
           OR starts_with(t, nullif(regexp_extract(g, '[0-9]+'), ''))
       ), false) AS invoice_number_mismatch
FROM numbered
