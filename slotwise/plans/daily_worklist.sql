-- Every date's confirmed bookings in queue order, pages of five.
WITH r AS (
  SELECT a.date AS slot_date, b.id AS booking_id, b.queue_number,
         row_number() OVER (PARTITION BY a.date ORDER BY b.queue_number NULLS LAST,
                            b.created_at NULLS FIRST, b.id) AS position,
         count(*) OVER (PARTITION BY a.date) AS total
  FROM bookings b JOIN availability a ON a.id = b.availability_id
  WHERE b.booking_status = 'confirmed'
)
SELECT slot_date, booking_id, queue_number, CAST(position AS BIGINT) AS position,
       CAST(ceil(position / 5.0) AS BIGINT) AS page, CAST(total AS BIGINT) AS total,
       CAST(ceil(total / 5.0) AS BIGINT) AS total_pages
FROM r
