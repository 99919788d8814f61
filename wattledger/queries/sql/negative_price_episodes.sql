WITH ${latest_rows},
negative AS (SELECT * FROM current_price WHERE price < 0 AND delivery_end > delivery_start),
starts AS (
    SELECT DISTINCT market, area_code, delivery_start AS episode_start
    FROM negative n
    WHERE NOT EXISTS (
        FROM negative e
        WHERE e.market = n.market AND e.area_code = n.area_code
          AND e.delivery_start < n.delivery_start AND e.delivery_end >= n.delivery_start
    )
)
SELECT n.market, n.area_code, episode_start, max(delivery_end) AS episode_end, count(*) AS periods,
       min(price) AS min_price
FROM negative n
ASOF JOIN starts s ON s.market = n.market AND s.area_code = n.area_code AND delivery_start >= episode_start
GROUP BY ALL
