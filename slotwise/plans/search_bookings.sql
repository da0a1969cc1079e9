-- Newest 100 confirmed bookings whose code, guest name or email contains 'ma'.
WITH m AS (
  SELECT * FROM bookings
  WHERE booking_status = 'confirmed'
    AND (reference_code ILIKE '%ma%' OR guest_name ILIKE '%ma%' OR guest_email ILIKE '%ma%')
  ORDER BY created_at DESC NULLS LAST, id
  LIMIT 100
)
SELECT m.id AS booking_id, m.reference_code, m.guest_name, m.guest_email, m.status,
       a.date AS booking_date, s.name AS service_name, v.name AS variant_name,
       v.price AS variant_price, m.created_at,
       CAST(row_number() OVER (ORDER BY m.created_at DESC NULLS LAST, m.id) AS INTEGER) AS rank
FROM m
LEFT JOIN availability a ON a.id = m.availability_id
LEFT JOIN services s ON s.id = m.service_id
LEFT JOIN service_variants v ON v.id = m.variant_id
