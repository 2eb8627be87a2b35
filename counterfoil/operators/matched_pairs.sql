-- The pairs of the reconciliation, with their ids.
SELECT * FROM near_pairs WHERE amount_gap = 0 AND day_gap = 0
