-- The readable rows of one supplier that are within a week and five units, and whose numbers match.
SELECT * FROM number_verdicts WHERE is_match
