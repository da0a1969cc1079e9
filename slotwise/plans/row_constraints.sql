-- Rows breaking declared text lengths or the closure shape rule.
SELECT table_name, row_id, rule FROM (
  SELECT 'users' AS table_name, id AS row_id, unnest(list_filter([
    CASE WHEN length(name) > 255 THEN 'too_long:name' END,
    CASE WHEN length(email) > 255 THEN 'too_long:email' END,
    CASE WHEN length(phone) > 20 THEN 'too_long:phone' END,
    CASE WHEN length(role) > 50 THEN 'too_long:role' END], lambda x: x IS NOT NULL)) AS rule FROM users
  UNION ALL
  SELECT 'services', id, unnest(list_filter([
    CASE WHEN length(name) > 255 THEN 'too_long:name' END,
    CASE WHEN length(image_url) > 500 THEN 'too_long:image_url' END], lambda x: x IS NOT NULL)) FROM services
  UNION ALL
  SELECT 'service_variants', id, unnest(list_filter([
    CASE WHEN length(name) > 255 THEN 'too_long:name' END], lambda x: x IS NOT NULL)) FROM service_variants
  UNION ALL
  SELECT 'closed_dates', id, unnest(list_filter([
    CASE WHEN length(type) > 50 THEN 'too_long:type' END,
    CASE WHEN length(reason) > 255 THEN 'too_long:reason' END,
    CASE WHEN NOT coalesce((type = 'recurring' AND day_of_week IS NOT NULL AND date IS NULL)
                        OR (type = 'specific' AND date IS NOT NULL AND day_of_week IS NULL), FALSE)
         THEN 'closure_shape' END], lambda x: x IS NOT NULL)) FROM closed_dates
  UNION ALL
  SELECT 'bookings', id, unnest(list_filter([
    CASE WHEN length(guest_name) > 255 THEN 'too_long:guest_name' END,
    CASE WHEN length(guest_email) > 255 THEN 'too_long:guest_email' END,
    CASE WHEN length(guest_phone) > 20 THEN 'too_long:guest_phone' END,
    CASE WHEN length(reference_code) > 20 THEN 'too_long:reference_code' END,
    CASE WHEN length(motorcycle_plate) > 100 THEN 'too_long:motorcycle_plate' END,
    CASE WHEN length(motorcycle_color) > 100 THEN 'too_long:motorcycle_color' END,
    CASE WHEN length(motorcycle_model) > 100 THEN 'too_long:motorcycle_model' END,
    CASE WHEN length(payment_method) > 50 THEN 'too_long:payment_method' END,
    CASE WHEN length(status) > 50 THEN 'too_long:status' END,
    CASE WHEN length(booking_status) > 50 THEN 'too_long:booking_status' END,
    CASE WHEN length(ip_address) > 45 THEN 'too_long:ip_address' END], lambda x: x IS NOT NULL)) FROM bookings
  UNION ALL
  SELECT 'payments', id, unnest(list_filter([
    CASE WHEN length(gateway_invoice_id) > 255 THEN 'too_long:gateway_invoice_id' END,
    CASE WHEN length(payment_type) > 50 THEN 'too_long:payment_type' END,
    CASE WHEN length(status) > 50 THEN 'too_long:status' END], lambda x: x IS NOT NULL)) FROM payments
  UNION ALL
  SELECT 'audit_logs', id, unnest(list_filter([
    CASE WHEN length(action) > 255 THEN 'too_long:action' END,
    CASE WHEN length(target_table) > 100 THEN 'too_long:target_table' END], lambda x: x IS NOT NULL)) FROM audit_logs
  UNION ALL
  SELECT 'booking_status_logs', id, unnest(list_filter([
    CASE WHEN length(status) > 50 THEN 'too_long:status' END], lambda x: x IS NOT NULL)) FROM booking_status_logs
)
