-- Receipts for payments whose booking, slot and service exist.
SELECT p.id AS payment_id, p.booking_id, b.reference_code, p.amount, p.amount_paid,
       p.remaining_balance, p.payment_type, p.status AS payment_status, p.paid_at,
       a.date AS slot_date, s.name AS service_name, v.name AS variant_name,
       b.guest_name, b.guest_email
FROM payments p
JOIN bookings b ON b.id = p.booking_id
JOIN availability a ON a.id = b.availability_id
JOIN services s ON s.id = b.service_id
LEFT JOIN service_variants v ON v.id = b.variant_id
