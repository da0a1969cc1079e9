-- Customer messages per logged status step, when there is an email to send to.
WITH r AS (
  SELECT l.id AS log_id, b.id AS booking_id,
    CASE WHEN coalesce(b.guest_email, '') = '' THEN u.email ELSE b.guest_email END AS recipient,
    CASE WHEN coalesce(b.guest_name, '') = '' THEN u.name ELSE b.guest_name END AS name,
    CASE WHEN l.status = 'confirmed' THEN 'booking_confirmed' ELSE l.status END AS type,
    b.reference_code, b.queue_number, s.name AS service_name, v.name AS variant_name
  FROM booking_status_logs l
  JOIN bookings b ON b.id = l.booking_id
  LEFT JOIN users u ON u.id = b.user_id
  LEFT JOIN services s ON s.id = b.service_id
  LEFT JOIN service_variants v ON v.id = b.variant_id
  WHERE l.status IN ('confirmed', 'in_progress', 'done', 'picked_up')
)
SELECT * FROM r WHERE coalesce(recipient, '') <> ''
