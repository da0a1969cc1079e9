-- Every slot with places taken by holds and confirmed bookings.
WITH booked AS (
  SELECT availability_id, count(*) AS booked
  FROM bookings WHERE booking_status IN ('locked', 'confirmed')
  GROUP BY availability_id
)
SELECT a.id AS availability_id, a.service_id, a.date, a.capacity, a.is_open,
       CAST(coalesce(b.booked, 0) AS BIGINT) AS booked,
       CAST(a.capacity - coalesce(b.booked, 0) AS BIGINT) AS remaining
FROM availability a LEFT JOIN booked b ON b.availability_id = a.id
