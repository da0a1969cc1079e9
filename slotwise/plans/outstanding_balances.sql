-- Balances owed on confirmed bookings not yet picked up, from the latest payment.
WITH lp AS (
  SELECT booking_id,
         arg_max(id, (created_at, id)) AS payment_id,
         arg_max(remaining_balance, (created_at, id)) AS remaining_balance,
         arg_max(amount_paid, (created_at, id)) AS amount_paid,
         arg_max(amount, (created_at, id)) AS amount,
         arg_max(is_fully_paid, (created_at, id)) AS is_fully_paid
  FROM payments WHERE booking_id IS NOT NULL GROUP BY booking_id
)
SELECT b.id AS booking_id, b.user_id, b.reference_code, b.status, a.date AS slot_date,
       lp.payment_id, lp.remaining_balance, lp.amount_paid, lp.amount
FROM bookings b
JOIN lp ON lp.booking_id = b.id
LEFT JOIN availability a ON a.id = b.availability_id
WHERE b.booking_status = 'confirmed'
  AND (b.status IS NULL OR b.status NOT IN ('picked_up', 'cancelled'))
  AND NOT coalesce(lp.is_fully_paid, FALSE) AND lp.remaining_balance > 0
