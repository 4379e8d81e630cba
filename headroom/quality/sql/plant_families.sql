-- uses: white_space, listed_entries
WITH RECURSIVE placed AS (
    SELECT DISTINCT resource_key, nullif(translate(upper(plant_name), (FROM white_space), ''), '') AS plant_key
    FROM listed_entries
), reach(resource_key, relative) AS (
    SELECT resource_key, resource_key FROM placed
    UNION
    SELECT reach.resource_key, there.resource_key
    FROM reach JOIN placed AS here ON here.resource_key = relative JOIN placed AS there USING (plant_key)
)
SELECT reach.resource_key, min(relative) AS family_key, count(DISTINCT relative) AS n_resources,
    count(DISTINCT plant_key) AS n_plants
FROM reach JOIN placed ON placed.resource_key = relative
GROUP BY ALL
