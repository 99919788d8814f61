WITH numbered AS (
    SELECT *, row_number() OVER in_turn AS place, lead(requested_at) OVER in_turn AS next_at
    FROM api_request_log
    WHERE endpoint_id IS NOT NULL AND requested_at IS NOT NULL
    WINDOW in_turn AS (PARTITION BY endpoint_id ORDER BY requested_at, request_id)
),
bad AS (
    SELECT *, place - row_number() OVER (PARTITION BY endpoint_id ORDER BY place) AS island
    FROM numbered WHERE success IS NOT TRUE
)
SELECT first(request_id ORDER BY place) AS first_request_id, endpoint_id,
       min(requested_at) AS started_at, max(requested_at) AS last_bad_at,
       count(*) AS requests, count(success) AS failed, last(next_at ORDER BY place) AS recovered_at
FROM bad
GROUP BY endpoint_id, island
HAVING count(*) >= 2
