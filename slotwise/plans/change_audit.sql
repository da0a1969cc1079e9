-- Audit rows due for staff changes; the first n of equal changes are accounted for by n audit rows.
WITH d AS (
  SELECT l.id AS log_id, l.changed_by AS user_id, l.booking_id AS target_id, l.created_at,
         CASE WHEN l.status = 'confirmed' THEN 'walkin_created' ELSE 'status_changed_to_' || l.status END AS action,
         CASE WHEN l.status = 'confirmed'
              THEN 'Walk-in booking created: ' || coalesce(reference_code, 'null') || ' for ' || coalesce(guest_name, 'null')
              ELSE 'Booking ' || coalesce(reference_code, 'null') || ' marked as ' || l.status END AS details
  FROM booking_status_logs l JOIN bookings b ON b.id = l.booking_id
  WHERE l.status IN ('in_progress', 'done', 'picked_up') OR (l.status = 'confirmed' AND l.changed_by IS NOT NULL)
), a AS (
  SELECT action, target_id, count(*) AS n FROM audit_logs WHERE target_table = 'bookings' GROUP BY ALL
)
SELECT log_id, user_id, d.action, 'bookings' AS target_table, d.target_id, details,
       row_number() OVER (PARTITION BY d.action, d.target_id ORDER BY created_at NULLS LAST, log_id)
         <= coalesce(a.n, 0) AS recorded
FROM d LEFT JOIN a ON a.action = d.action AND a.target_id = d.target_id
