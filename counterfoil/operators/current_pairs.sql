-- Each current booking with every portal line that it matches.
SELECT entry_id, line_id FROM close_rows
WHERE day_gap = 0 AND amount_gap = 0 AND entry_id IN (SELECT entry_id FROM latest_entries)
