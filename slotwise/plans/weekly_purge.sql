-- Expired holds older than 30 days: deleted unless referenced.
SELECT b.id AS booking_id,
       NOT (EXISTS (SELECT 1 FROM payments p WHERE p.booking_id = b.id)
            OR EXISTS (SELECT 1 FROM booking_status_logs l WHERE l.booking_id = b.id)) AS deleted,
       CASE WHEN EXISTS (SELECT 1 FROM payments p WHERE p.booking_id = b.id)
              OR EXISTS (SELECT 1 FROM booking_status_logs l WHERE l.booking_id = b.id)
            THEN 'referenced' END AS reason
FROM bookings b
WHERE b.booking_status = 'expired'
  AND b.expires_at < TIMESTAMP '2024-01-15 12:00:00' - INTERVAL 30 DAY
