-- Lines with an integer id; a bad age becomes null.
WITH people_fields AS (SELECT line, string_split(line, ',') AS f FROM people)
SELECT CAST(f[1] AS INTEGER) AS id, f[2] AS name,
       CASE WHEN (regexp_matches(f[3], '^-?[0-9]+\z') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL) THEN CAST(f[3] AS INTEGER) END AS age
FROM people_fields
WHERE len(f) >= 3 AND (regexp_matches(f[1], '^-?[0-9]+\z') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL)
