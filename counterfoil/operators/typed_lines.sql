-- Every portal line, staged, with its date and amounts where they can be read.
WITH staged AS (
    SELECT line_id, received_at,
           regexp_replace(coalesce(COLUMNS(* EXCLUDE (line_id, received_at)), ''),
                          '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
    FROM portal_lines
), amounts AS (
    SELECT line_id,
           try_cast(regexp_extract(COLUMNS(['value', 'taxable_value', 'tax_amount']),
                                   '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE)
    FROM staged
)
SELECT s.*,
       CASE WHEN regexp_full_match(s.date, '[0-9]{1,2}[-/.][0-9]{1,2}[-/.][1-9][0-9]{3}')
            THEN try_strptime(translate(s.date, '/.', '--'), '%d-%m-%Y')::DATE END AS invoice_date,
       CASE WHEN abs(a.value) < 1e12 THEN round_even(a.value, 0) + 0.0 END AS total,
       CASE WHEN abs(a.taxable_value) < 1e12 THEN round_even(a.taxable_value, 0) + 0.0 END AS taxable,
       CASE WHEN abs(a.tax_amount) < 1e12 THEN round_even(a.tax_amount, 0) + 0.0 END AS tax,
       make_timestamp(epoch_us(s.received_at))::DATE AS received_day
FROM staged s JOIN amounts a USING (line_id)
