-- Next queue number per slot: confirmed-only and over all bookings.
WITH m AS (
  SELECT availability_id,
         max(queue_number) FILTER (WHERE booking_status = 'confirmed') AS mc,
         max(queue_number) AS ma
  FROM bookings GROUP BY availability_id
)
SELECT a.id AS availability_id,
       CAST(coalesce(m.mc, 0) + 1 AS INTEGER) AS next_confirmed,
       CAST(coalesce(m.ma, 0) + 1 AS INTEGER) AS next_any
FROM availability a LEFT JOIN m ON m.availability_id = a.id
