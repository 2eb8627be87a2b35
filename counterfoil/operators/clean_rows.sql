-- Both feeds' readable rows in one list.
SELECT * EXCLUDE (readable) FROM typed_rows WHERE readable
