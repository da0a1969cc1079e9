-- Open slots after today, not closed by date or weekday, with places left.
WITH booked AS (
  SELECT availability_id, count(*) AS booked
  FROM bookings
  WHERE booking_status IN ('locked', 'confirmed')
  GROUP BY availability_id
)
SELECT a.id AS availability_id, a.service_id, a.date, a.capacity,
       CAST(coalesce(b.booked, 0) AS BIGINT) AS booked,
       CAST(a.capacity - coalesce(b.booked, 0) AS BIGINT) AS remaining
FROM availability a
LEFT JOIN booked b ON b.availability_id = a.id
WHERE a.is_open
  AND a.date > DATE '2024-01-15'
  AND NOT EXISTS (SELECT 1 FROM closed_dates d WHERE d.type = 'specific' AND d.date = a.date)
  AND NOT EXISTS (SELECT 1 FROM closed_dates d
                  WHERE d.type = 'recurring' AND d.day_of_week = dayofweek(a.date))
  AND a.capacity - coalesce(b.booked, 0) > 0
