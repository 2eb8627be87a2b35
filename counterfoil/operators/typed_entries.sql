-- Every ledger entry, staged, with its date and amounts where they can be read.
WITH staged AS (
    SELECT entry_id, received_at,
           regexp_replace(coalesce(COLUMNS(* EXCLUDE (entry_id, received_at)), 'None'),
                          '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
    FROM ledger_entries
), amounts AS (
    SELECT entry_id,
           try_cast(regexp_extract(COLUMNS(['value', 'gross_total']),
                                   '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE)
    FROM staged
)
SELECT s.*,
       split_part(s.invoice_number, ' / ', 1) AS number,
       CASE WHEN regexp_full_match(split_part(s.date, ' ', 1), '[1-9][0-9]{3}[-/.][0-9]{1,2}[-/.][0-9]{1,2}')
            THEN try_strptime(translate(split_part(s.date, ' ', 1), '/.', '--'), '%Y-%m-%d')::DATE END AS invoice_date,
       CASE WHEN abs(a.value) < 1e12 THEN round_even(a.value, 0) + 0.0 END AS net,
       CASE WHEN abs(a.gross_total) < 1e12 THEN round_even(a.gross_total, 0) + 0.0 END AS total,
       make_timestamp(epoch_us(s.received_at))::DATE AS received_day
FROM staged s JOIN amounts a USING (entry_id)
