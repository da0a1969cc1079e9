-- Today's confirmed bookings, newest first.
WITH t AS (
  SELECT b.id AS booking_id, b.reference_code, b.guest_name, b.guest_email, b.status,
         b.booking_status, b.payment_method, b.is_walkin, a.date AS booking_date,
         s.name AS service_name, v.name AS variant_name, b.created_at
  FROM bookings b
  LEFT JOIN availability a ON a.id = b.availability_id
  LEFT JOIN services s ON s.id = b.service_id
  LEFT JOIN service_variants v ON v.id = b.variant_id
  WHERE b.booking_status = 'confirmed'
    AND (a.date = DATE '2024-01-15'
         OR (b.availability_id IS NULL AND CAST(b.created_at AS DATE) = DATE '2024-01-15'))
)
SELECT *, CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, booking_id) AS INTEGER)
          AS position
FROM t
