-- Per staff member, the in-progress bookings they started.
SELECT l.changed_by AS staff_id, b.id AS booking_id, l.id AS log_id, l.created_at AS started_at,
       b.reference_code,
       CAST(row_number() OVER (PARTITION BY l.changed_by ORDER BY l.created_at NULLS FIRST, l.id)
            AS INTEGER) AS position
FROM bookings b
JOIN booking_status_logs l ON l.booking_id = b.id
WHERE b.booking_status = 'confirmed' AND b.status = 'in_progress'
  AND l.status = 'in_progress' AND l.changed_by IS NOT NULL
