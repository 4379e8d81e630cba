WITH pairs AS (
    SELECT *, lag(fetch_id) OVER arrival AS previous_fetch_id, lag(body) OVER arrival AS previous_body
    FROM (SELECT DISTINCT * FROM daily_files WHERE http_status = 200 AND strlen(body) > 300)
    WINDOW arrival AS (PARTITION BY feed_id, file_date ORDER BY fetched_at, fetch_id)
    QUALIFY previous_fetch_id IS NOT NULL
), after AS (
    SELECT fetch_id, unnest(regexp_split_to_array(body, '\r?\n')) AS line FROM pairs
), before AS (
    SELECT fetch_id, unnest(regexp_split_to_array(previous_body, '\r?\n')) AS line FROM pairs
), added AS (
    FROM after EXCEPT ALL FROM before
), removed AS (
    FROM before EXCEPT ALL FROM after
)
SELECT fetch_id, feed_id, file_date, previous_fetch_id, body = previous_body AS identical,
    (SELECT count(*) FROM added WHERE added.fetch_id = pairs.fetch_id AND line <> '') AS n_added,
    (SELECT count(*) FROM removed WHERE removed.fetch_id = pairs.fetch_id AND line <> '') AS n_removed
FROM pairs
