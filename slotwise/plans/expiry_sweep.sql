-- Holds past their expiry at 2024-01-15 12:00:00.
SELECT id AS booking_id, user_id, ip_address, expires_at AS abandoned_at
FROM bookings
WHERE booking_status = 'locked' AND expires_at < TIMESTAMP '2024-01-15 12:00:00'
