-- Every booking with account, service, variant, slot and payments.
SELECT b.id AS booking_id, b.reference_code, b.booking_status, b.status,
       u.name AS user_name, u.email AS user_email, s.name AS service_name,
       v.name AS variant_name, a.date AS slot_date, a.capacity,
       p.id AS payment_id, p.amount, p.amount_paid, p.remaining_balance,
       p.status AS payment_status, b.created_at
FROM bookings b
LEFT JOIN users u ON u.id = b.user_id
LEFT JOIN services s ON s.id = b.service_id
LEFT JOIN service_variants v ON v.id = b.variant_id
LEFT JOIN availability a ON a.id = b.availability_id
LEFT JOIN payments p ON p.booking_id = b.id
