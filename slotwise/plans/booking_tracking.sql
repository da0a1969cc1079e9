-- Tracking view with the status history of each booking.
WITH h AS (
  SELECT l.booking_id,
         list({'status': l.status, 'created_at': l.created_at, 'changed_by_name': u.name}
              ORDER BY l.created_at NULLS FIRST, l.id) AS history
  FROM booking_status_logs l LEFT JOIN users u ON u.id = l.changed_by
  GROUP BY l.booking_id
)
SELECT b.id AS booking_id, b.reference_code, b.user_id, b.booking_status, b.status,
       a.date AS slot_date, s.name AS service_name, coalesce(h.history, []) AS history
FROM bookings b
JOIN availability a ON a.id = b.availability_id
JOIN services s ON s.id = b.service_id
LEFT JOIN h ON h.booking_id = b.id
