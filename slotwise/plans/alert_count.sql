-- Per day, confirmed bookings that are pending or done.
WITH d AS (
  SELECT b.status,
         CASE WHEN b.availability_id IS NULL THEN CAST(b.created_at AS DATE) ELSE a.date END AS day
  FROM bookings b LEFT JOIN availability a ON a.id = b.availability_id
  WHERE b.booking_status = 'confirmed'
)
SELECT day, CAST(count(*) FILTER (WHERE status IN ('pending', 'done')) AS BIGINT) AS alert_count
FROM d WHERE day IS NOT NULL GROUP BY day
