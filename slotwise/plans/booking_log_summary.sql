-- Each booking with service, variant, payment and its status-log count.
WITH c AS (SELECT booking_id, count(*) AS n FROM booking_status_logs GROUP BY booking_id)
SELECT b.id AS booking_id, b.reference_code, b.status, s.name AS service_name,
       v.name AS variant_name, p.id AS payment_id, p.amount_paid,
       CAST(coalesce(c.n, 0) AS BIGINT) AS log_count
FROM bookings b
LEFT JOIN services s ON s.id = b.service_id
LEFT JOIN service_variants v ON v.id = b.variant_id
LEFT JOIN payments p ON p.booking_id = b.id
LEFT JOIN c ON c.booking_id = b.id
