SELECT feed, row_id, gstin, number, total, pair_count, total * (pair_count - 1) AS overstated
FROM invoices WHERE pair_count > 1
