-- The register's rows that have a non-empty city key.
WITH spellings AS (SELECT cidade AS spelling, is_newest FROM $register_rows)
SELECT value_key, is_newest FROM spellings JOIN $keyed_spellings USING (spelling) WHERE value_key <> ''
