-- Rejected person lines with the reason.
WITH people_fields AS (SELECT line, string_split(line, ',') AS f FROM people)
SELECT line, CASE WHEN len(f) < 3 THEN 'short' WHEN NOT (regexp_matches(f[1], '^-?[0-9]+\z') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL) THEN 'bad_id' ELSE 'bad_age' END AS reason
FROM people_fields
WHERE len(f) < 3 OR NOT (regexp_matches(f[1], '^-?[0-9]+\z') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL) OR NOT (regexp_matches(f[3], '^-?[0-9]+\z') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)
