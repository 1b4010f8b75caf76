-- Accepted people younger than 26.
WITH people_fields AS (SELECT line, string_split(line, ',') AS f FROM people)
SELECT CAST(f[1] AS INTEGER) AS id, f[2] AS name, CAST(f[3] AS INTEGER) AS age
FROM people_fields
WHERE len(f) >= 3 AND (regexp_matches(f[1], '^-?[0-9]+\z') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL) AND (regexp_matches(f[3], '^-?[0-9]+\z') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL) AND CAST(f[3] AS INTEGER) < 26
