-- Days of the current month for every active service, with bookable flags.
WITH booked AS (
  SELECT availability_id, count(*) AS booked
  FROM bookings WHERE booking_status IN ('locked', 'confirmed')
  GROUP BY availability_id
), bookable AS (
  SELECT a.service_id, a.date, CAST(a.capacity - coalesce(b.booked, 0) AS BIGINT) AS remaining
  FROM availability a LEFT JOIN booked b ON b.availability_id = a.id
  WHERE a.is_open AND a.date > DATE '2024-01-15'
    AND NOT EXISTS (SELECT 1 FROM closed_dates d WHERE d.type = 'specific' AND d.date = a.date)
    AND NOT EXISTS (SELECT 1 FROM closed_dates d
                    WHERE d.type = 'recurring' AND d.day_of_week = dayofweek(a.date))
    AND a.capacity - coalesce(b.booked, 0) > 0
), days AS (
  SELECT CAST(d AS DATE) AS day
  FROM generate_series(DATE '2024-01-01', DATE '2024-01-31', INTERVAL 1 DAY) g(d)
)
SELECT s.id AS service_id, days.day,
       days.day <= DATE '2024-01-15' AS is_past,
       days.day = DATE '2024-01-15' AS is_today,
       bk.remaining IS NOT NULL AS is_available,
       bk.remaining AS slots_left
FROM services s CROSS JOIN days
LEFT JOIN bookable bk ON bk.service_id = s.id AND bk.date = days.day
WHERE s.is_active
