${sized_batches},
-- Batches with the same subject are fetches of the same thing.
subjects AS (
    SELECT *, (feed, market, delivery_date, CASE WHEN feed IN ('capacity', 'flow') THEN delivery_area END) AS subject
    FROM sized
)
