-- Confirmed bookings from today on, in date and queue order, pages of five.
WITH r AS (
  SELECT b.id AS booking_id, a.date AS slot_date, b.queue_number,
         row_number() OVER (ORDER BY a.date, b.queue_number NULLS LAST,
                            b.created_at NULLS FIRST, b.id) AS position
  FROM bookings b JOIN availability a ON a.id = b.availability_id
  WHERE b.booking_status = 'confirmed' AND a.date >= DATE '2024-01-15'
)
SELECT booking_id, slot_date, queue_number, CAST(position AS BIGINT) AS position,
       CAST(ceil(position / 5.0) AS BIGINT) AS page,
       CAST(count(*) OVER () AS BIGINT) AS total,
       CAST(ceil(count(*) OVER () / 5.0) AS BIGINT) AS total_pages
FROM r
