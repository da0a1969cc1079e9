-- Staff walk-in view: confirmed bookings only.
WITH c AS (
  SELECT availability_id, count(*) AS confirmed
  FROM bookings WHERE booking_status = 'confirmed'
  GROUP BY availability_id
)
SELECT a.id AS availability_id, a.service_id, a.date, a.capacity,
       CAST(coalesce(c.confirmed, 0) AS BIGINT) AS confirmed,
       CAST(a.capacity - coalesce(c.confirmed, 0) AS BIGINT) AS remaining,
       CASE WHEN a.is_open IS NOT TRUE THEN 'no_slot'
            WHEN a.capacity - coalesce(c.confirmed, 0) <= 0 THEN 'full'
            ELSE 'available' END AS state
FROM availability a LEFT JOIN c ON c.availability_id = a.id
