-- Per service and date, movable confirmed bookings in queue order.
SELECT b.service_id, a.date AS slot_date, b.id AS booking_id, b.queue_number, b.status,
       CAST(row_number() OVER (PARTITION BY b.service_id, a.date
                               ORDER BY b.queue_number NULLS LAST, b.created_at NULLS FIRST, b.id)
            AS INTEGER) AS position
FROM bookings b JOIN availability a ON a.id = b.availability_id
WHERE b.booking_status = 'confirmed'
  AND (b.status IS NULL OR b.status NOT IN ('cancelled', 'picked_up'))
