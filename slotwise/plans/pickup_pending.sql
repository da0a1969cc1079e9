-- Done bookings awaiting pickup, one row per payment, in admin and staff order.
WITH r AS (
  SELECT b.id AS booking_id, b.reference_code, b.guest_name, s.name AS service_name,
         p.id AS payment_id, p.is_fully_paid, p.remaining_balance, a.date AS slot_date,
         b.updated_at
  FROM bookings b
  LEFT JOIN services s ON s.id = b.service_id
  LEFT JOIN availability a ON a.id = b.availability_id
  LEFT JOIN payments p ON p.booking_id = b.id
  WHERE b.booking_status = 'confirmed' AND b.status = 'done'
)
SELECT *,
  CAST(row_number() OVER (ORDER BY updated_at DESC NULLS FIRST, booking_id NULLS FIRST,
                          payment_id NULLS FIRST) AS INTEGER) AS admin_position,
  CAST(row_number() OVER (ORDER BY slot_date NULLS LAST, booking_id NULLS FIRST,
                          payment_id NULLS FIRST) AS INTEGER) AS staff_position
FROM r
