-- levenshtein counts bytes, so each pair is first respelled in an ASCII alphabet of its own.
-- uses: resource_roster
WITH unlisted AS (
    SELECT resource_key FROM resource_roster WHERE n_entries = 0
), pairs AS (
    SELECT unlisted.resource_key, other.resource_key AS candidate,
        array_to_string(list_distinct(string_split(unlisted.resource_key || other.resource_key, '')), '') AS letters,
        (SELECT string_agg(chr(code::INT), '') FROM range(1, 128) AS codes(code)) AS plain
    FROM unlisted JOIN resource_roster AS other
        ON length(other.resource_key) BETWEEN length(unlisted.resource_key) - 2 AND length(unlisted.resource_key) + 2
    WHERE other.n_rows = 0
), near AS (
    SELECT *, levenshtein(translate(resource_key, letters, plain), translate(candidate, letters, plain)) AS edits
    FROM pairs
    WHERE edits <= 2
)
SELECT resource_key, first(candidate ORDER BY edits, candidate) AS suggested_key, min(edits)::INT AS distance,
    count(candidate) AS n_candidates
FROM unlisted LEFT JOIN near USING (resource_key)
GROUP BY resource_key
