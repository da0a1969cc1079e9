-- Verdict per slot as an unforced capacity create request.
WITH staff AS (SELECT count(*) AS n FROM users WHERE role IN ('admin', 'staff'))
SELECT a.id AS availability_id, v.verdict, v.verdict IN ('REQUIRED', 'CAPACITY_ZERO', 'PAST_DATE') AS blocking
FROM availability a
LEFT JOIN services s ON s.id = a.service_id
CROSS JOIN staff
CROSS JOIN LATERAL (SELECT CASE
  WHEN a.service_id IS NULL OR a.date IS NULL OR a.capacity IS NULL OR a.capacity = 0 THEN 'REQUIRED'
  WHEN a.capacity < 1 THEN 'CAPACITY_ZERO'
  WHEN a.date < DATE '2024-01-15' THEN 'PAST_DATE'
  WHEN staff.n = 0 THEN 'NO_STAFF'
  WHEN staff.n = 1 AND a.capacity > 3 THEN 'LOW_STAFF'
  WHEN s.duration_hours > 0 AND a.capacity * s.duration_hours > 9 THEN 'EXCEEDS_HOURS'
  WHEN a.date = DATE '2024-01-15' THEN 'TODAY_DATE'
  ELSE 'OK' END AS verdict) v
