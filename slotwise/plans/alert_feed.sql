-- The four admin alert lists.
SELECT 'new_today' AS list, id AS booking_id, reference_code, status, booking_status, created_at
FROM bookings WHERE booking_status = 'confirmed' AND CAST(created_at AS DATE) = DATE '2024-01-15'
UNION ALL
SELECT 'pending_today', b.id, b.reference_code, b.status, b.booking_status, b.created_at
FROM bookings b LEFT JOIN availability a ON a.id = b.availability_id
WHERE b.booking_status = 'confirmed' AND b.status = 'pending'
  AND (a.date = DATE '2024-01-15'
       OR (b.availability_id IS NULL AND CAST(b.created_at AS DATE) = DATE '2024-01-15'))
UNION ALL
SELECT 'awaiting_pickup', id, reference_code, status, booking_status, created_at
FROM bookings WHERE booking_status = 'confirmed' AND status = 'done'
UNION ALL
SELECT 'expired_today', id, reference_code, status, booking_status, created_at
FROM bookings WHERE booking_status = 'expired' AND CAST(created_at AS DATE) = DATE '2024-01-15'
