-- Who started each booking's work and whether someone else finished it.
WITH s AS (
  SELECT booking_id, arg_max(changed_by, (created_at, id)) AS started_by
  FROM booking_status_logs WHERE status = 'in_progress' AND booking_id IS NOT NULL GROUP BY booking_id
), f AS (
  SELECT booking_id, arg_max(changed_by, (created_at, id)) AS finished_by
  FROM booking_status_logs WHERE status = 'done' GROUP BY booking_id
)
SELECT s.booking_id, s.started_by, u.name AS started_by_name, f.finished_by,
       CASE WHEN s.started_by IS NOT NULL AND f.finished_by IS NOT NULL
            THEN s.started_by <> f.finished_by END AS finished_by_other
FROM s LEFT JOIN f ON f.booking_id = s.booking_id
LEFT JOIN users u ON u.id = s.started_by
