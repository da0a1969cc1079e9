-- Primary-key, uniqueness and foreign-key violations.
WITH pk AS (
  SELECT 'users' AS t, id, count(*) AS n FROM users GROUP BY id
  UNION ALL SELECT 'services', id, count(*) FROM services GROUP BY id
  UNION ALL SELECT 'service_variants', id, count(*) FROM service_variants GROUP BY id
  UNION ALL SELECT 'availability', id, count(*) FROM availability GROUP BY id
  UNION ALL SELECT 'bookings', id, count(*) FROM bookings GROUP BY id
  UNION ALL SELECT 'payments', id, count(*) FROM payments GROUP BY id
  UNION ALL SELECT 'booking_status_logs', id, count(*) FROM booking_status_logs GROUP BY id
  UNION ALL SELECT 'audit_logs', id, count(*) FROM audit_logs GROUP BY id
)
SELECT t AS table_name, 'pk' AS rule, id AS row_id, CAST(n AS VARCHAR) AS value
FROM pk WHERE n > 1 AND id IS NOT NULL
UNION ALL
SELECT 'users', 'unique_email', id, email FROM users
WHERE email IN (SELECT email FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
UNION ALL
SELECT 'availability', 'unique_slot', a.id, a.service_id || '|' || strftime(a.date, '%Y-%m-%d')
FROM availability a JOIN (SELECT service_id, date FROM availability
                          WHERE service_id IS NOT NULL AND date IS NOT NULL
                          GROUP BY service_id, date HAVING count(*) > 1) d
  ON d.service_id = a.service_id AND d.date = a.date
UNION ALL
SELECT 'bookings', 'unique_reference_code', id, reference_code FROM bookings
WHERE reference_code IN (SELECT reference_code FROM bookings WHERE reference_code IS NOT NULL
                         GROUP BY reference_code HAVING count(*) > 1)
UNION ALL SELECT 'service_variants', 'fk_service_id', id, service_id FROM service_variants
  WHERE service_id IS NOT NULL AND service_id NOT IN (SELECT id FROM services WHERE id IS NOT NULL)
UNION ALL SELECT 'availability', 'fk_service_id', id, service_id FROM availability
  WHERE service_id IS NOT NULL AND service_id NOT IN (SELECT id FROM services WHERE id IS NOT NULL)
UNION ALL SELECT 'bookings', 'fk_user_id', id, user_id FROM bookings
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL SELECT 'bookings', 'fk_service_id', id, service_id FROM bookings
  WHERE service_id IS NOT NULL AND service_id NOT IN (SELECT id FROM services WHERE id IS NOT NULL)
UNION ALL SELECT 'bookings', 'fk_variant_id', id, variant_id FROM bookings
  WHERE variant_id IS NOT NULL AND variant_id NOT IN (SELECT id FROM service_variants WHERE id IS NOT NULL)
UNION ALL SELECT 'bookings', 'fk_availability_id', id, availability_id FROM bookings
  WHERE availability_id IS NOT NULL AND availability_id NOT IN (SELECT id FROM availability WHERE id IS NOT NULL)
UNION ALL SELECT 'bookings', 'fk_updated_by', id, updated_by FROM bookings
  WHERE updated_by IS NOT NULL AND updated_by NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL SELECT 'payments', 'fk_booking_id', id, booking_id FROM payments
  WHERE booking_id IS NOT NULL AND booking_id NOT IN (SELECT id FROM bookings WHERE id IS NOT NULL)
UNION ALL SELECT 'booking_status_logs', 'fk_booking_id', id, booking_id FROM booking_status_logs
  WHERE booking_id IS NOT NULL AND booking_id NOT IN (SELECT id FROM bookings WHERE id IS NOT NULL)
UNION ALL SELECT 'booking_status_logs', 'fk_changed_by', id, changed_by FROM booking_status_logs
  WHERE changed_by IS NOT NULL AND changed_by NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL SELECT 'audit_logs', 'fk_user_id', id, user_id FROM audit_logs
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
