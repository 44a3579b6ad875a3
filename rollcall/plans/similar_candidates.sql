-- uses: described_users
-- All pairs that could be similar, with their names. DuckDB measures edits in bytes, not in code
-- points, so the distance is left to the caller.
WITH people AS (
    SELECT account, birth_date, country,
           lower(nullif(trim(first_name, ' '), '')) || ' '
               || lower(nullif(trim(last_name, ' '), '')) AS name
    FROM described_users
    WHERE is_current AND name IS NOT NULL
)
SELECT a.account AS account_a, b.account AS account_b, birth_date, country,
       a.name AS name_a, b.name AS name_b
FROM people AS a JOIN people AS b USING (birth_date, country)
WHERE a.account < b.account
