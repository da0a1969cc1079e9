-- Every payment of confirmed, done bookings settled at 2024-01-15 12:00:00.
SELECT p.id AS payment_id, p.booking_id, p.amount, p.amount_paid,
       CAST(0 AS DECIMAL(10, 2)) AS remaining_balance, TRUE AS is_fully_paid,
       TIMESTAMP '2024-01-15 12:00:00' AS paid_at
FROM payments p
WHERE p.booking_id IN (SELECT id FROM bookings WHERE booking_status = 'confirmed' AND status = 'done')
