-- Whole seconds left on each hold at 2024-01-15 12:00:00.
WITH s AS (
  SELECT id AS booking_id, booking_status, expires_at,
         CAST(trunc((epoch_us(expires_at) - epoch_us(TIMESTAMP '2024-01-15 12:00:00')) / 1000000.0)
              AS BIGINT) AS seconds_left
  FROM bookings
)
SELECT *, coalesce(booking_status = 'locked' AND seconds_left > 0, FALSE) AS live FROM s
