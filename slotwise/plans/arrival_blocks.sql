-- Arrival block per confirmed booking.
WITH c AS (
  SELECT b.id AS booking_id, b.queue_number,
         CAST(CASE WHEN a.capacity IS NULL OR a.capacity = 0 THEN 10 ELSE a.capacity END AS INTEGER)
           AS capacity_used
  FROM bookings b LEFT JOIN availability a ON a.id = b.availability_id
  WHERE b.booking_status = 'confirmed'
)
SELECT booking_id, queue_number, capacity_used,
       CASE WHEN queue_number IS NULL OR queue_number <= ceil(capacity_used / 2.0)
            THEN 'Morning Block' ELSE 'Afternoon Block' END AS block,
       CASE WHEN queue_number IS NULL OR queue_number <= ceil(capacity_used / 2.0)
            THEN '8:00AM – 11:00AM' ELSE '1:00PM – 4:00PM' END AS time
FROM c
