SELECT entry_id, line_id, amount_gap, day_gap, count(*) OVER (PARTITION BY entry_id) AS candidate_count
FROM near_pairs
WHERE entry_id NOT IN (SELECT entry_id FROM matched_pairs) AND line_id NOT IN (SELECT line_id FROM matched_pairs)
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY abs(amount_gap), abs(day_gap), line_id) = 1
