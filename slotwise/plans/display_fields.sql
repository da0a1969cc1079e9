-- Display text for confirmed bookings.
WITH lp AS (
  SELECT booking_id, arg_max(amount, (created_at, id)) AS amount
  FROM payments WHERE booking_id IS NOT NULL GROUP BY booking_id
)
SELECT b.id AS booking_id,
       CASE WHEN lp.amount IS NOT NULL THEN '₱' || format('{:,.2f}', lp.amount) END AS amount_text,
       strftime(a.date, '%B ') || CAST(day(a.date) AS VARCHAR) || strftime(a.date, ', %Y') AS date_text,
       CASE WHEN s.name IS NOT NULL THEN s.name || coalesce(' — ' || v.name, '') END AS service_label
FROM bookings b
LEFT JOIN lp ON lp.booking_id = b.id
LEFT JOIN availability a ON a.id = b.availability_id
LEFT JOIN services s ON s.id = b.service_id
LEFT JOIN service_variants v ON v.id = b.variant_id
WHERE b.booking_status = 'confirmed'
