-- Slip record per confirmed booking, dashes for missing text, zero for missing money.
WITH lp AS (
  SELECT booking_id, arg_max(amount, (created_at, id)) AS amount,
         arg_max(amount_paid, (created_at, id)) AS amount_paid,
         arg_max(remaining_balance, (created_at, id)) AS remaining_balance
  FROM payments WHERE booking_id IS NOT NULL GROUP BY booking_id
), r AS (
  SELECT b.id AS booking_id, b.reference_code,
    CASE WHEN b.guest_name IS NULL OR regexp_full_match(b.guest_name, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*') THEN u.name
         ELSE b.guest_name END AS customer,
    s.name AS service_name, v.name AS variant_name, upper(b.motorcycle_plate) AS plate,
    b.motorcycle_model AS model, b.motorcycle_color AS color, a.date AS slot_date,
    b.queue_number, lp.amount, lp.amount_paid, lp.remaining_balance, b.payment_method
  FROM bookings b
  LEFT JOIN users u ON u.id = b.user_id
  LEFT JOIN services s ON s.id = b.service_id
  LEFT JOIN service_variants v ON v.id = b.variant_id
  LEFT JOIN availability a ON a.id = b.availability_id
  LEFT JOIN lp ON lp.booking_id = b.id
  WHERE b.booking_status = 'confirmed'
)
SELECT booking_id,
  CASE WHEN coalesce(reference_code, '') = '' THEN '—' ELSE reference_code END AS reference_code,
  CASE WHEN coalesce(customer, '') = '' THEN '—' ELSE customer END AS customer,
  CASE WHEN coalesce(service_name, '') = '' THEN '—' ELSE service_name END AS service_name,
  CASE WHEN coalesce(variant_name, '') = '' THEN '—' ELSE variant_name END AS variant_name,
  CASE WHEN coalesce(plate, '') = '' THEN '—' ELSE plate END AS plate,
  CASE WHEN coalesce(model, '') = '' THEN '—' ELSE model END AS model,
  CASE WHEN coalesce(color, '') = '' THEN '—' ELSE color END AS color,
  slot_date, queue_number,
  CAST(coalesce(amount, 0) AS DECIMAL(10, 2)) AS amount,
  CAST(coalesce(amount_paid, 0) AS DECIMAL(10, 2)) AS amount_paid,
  CAST(coalesce(remaining_balance, 0) AS DECIMAL(10, 2)) AS remaining_balance,
  payment_method
FROM r
