-- Newest 100 payments with booking code and guest name.
WITH top AS (
  SELECT * FROM payments ORDER BY created_at DESC NULLS LAST, id LIMIT 100
)
SELECT t.id AS payment_id, t.created_at, t.amount, t.amount_paid, t.remaining_balance,
       t.payment_type, t.status AS payment_status, t.booking_id, b.reference_code, b.guest_name,
       CAST(row_number() OVER (ORDER BY t.created_at DESC NULLS LAST, t.id) AS INTEGER) AS rank
FROM top t LEFT JOIN bookings b ON b.id = t.booking_id
