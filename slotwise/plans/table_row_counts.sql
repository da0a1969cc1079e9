-- Row count per booking-system table.
SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM users
UNION ALL SELECT 'services', count(*) FROM services
UNION ALL SELECT 'service_variants', count(*) FROM service_variants
UNION ALL SELECT 'availability', count(*) FROM availability
UNION ALL SELECT 'bookings', count(*) FROM bookings
UNION ALL SELECT 'booking_status_logs', count(*) FROM booking_status_logs
UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'audit_logs', count(*) FROM audit_logs
