-- The invoices in no pair.
SELECT * FROM invoices WHERE pair_count = 0
