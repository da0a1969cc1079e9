-- Each customer's confirmed and expired bookings with a slot, newest first.
SELECT b.user_id, b.id AS booking_id, b.reference_code, b.booking_status, b.status,
       a.date AS slot_date, s.name AS service_name, b.created_at,
       (b.booking_status = 'confirmed' AND coalesce(b.status IN ('pending', 'in_progress', 'done'), FALSE))
         AS is_active,
       CAST(row_number() OVER (PARTITION BY b.user_id ORDER BY b.created_at DESC NULLS LAST, b.id)
            AS INTEGER) AS position
FROM bookings b
JOIN availability a ON a.id = b.availability_id
LEFT JOIN services s ON s.id = b.service_id
WHERE b.user_id IS NOT NULL AND b.booking_status IN ('confirmed', 'expired')
