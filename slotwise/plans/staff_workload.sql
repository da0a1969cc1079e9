-- Per staff member and day: status steps logged and bookings touched.
SELECT l.changed_by AS staff_id, u.name AS staff_name, CAST(l.created_at AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS steps,
       CAST(count(*) FILTER (WHERE l.status = 'confirmed') AS BIGINT) AS confirmed,
       CAST(count(*) FILTER (WHERE l.status = 'in_progress') AS BIGINT) AS started,
       CAST(count(*) FILTER (WHERE l.status = 'done') AS BIGINT) AS finished,
       CAST(count(*) FILTER (WHERE l.status = 'picked_up') AS BIGINT) AS picked_up,
       CAST(count(DISTINCT l.booking_id) AS BIGINT) AS bookings
FROM booking_status_logs l
LEFT JOIN (SELECT DISTINCT ON (id) id, name FROM users ORDER BY id) u ON u.id = l.changed_by
WHERE l.changed_by IS NOT NULL
GROUP BY l.changed_by, u.name, CAST(l.created_at AS DATE)
