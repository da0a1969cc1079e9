-- Each customer's latest confirmed booking, ties to the smallest id.
WITH r AS (
  SELECT b.*, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, id) AS rn
  FROM bookings b WHERE user_id IS NOT NULL AND booking_status = 'confirmed'
)
SELECT r.user_id, r.id AS booking_id, r.created_at, r.motorcycle_plate, r.motorcycle_model,
       r.motorcycle_color, r.motorcycle_description, r.service_id, s.name AS service_name,
       r.variant_id, v.name AS variant_name
FROM r
LEFT JOIN services s ON s.id = r.service_id
LEFT JOIN service_variants v ON v.id = r.variant_id
WHERE rn = 1
