-- Hours of work and until pickup, from the first log of each step.
WITH l AS (
  SELECT booking_id, min(created_at) FILTER (status = 'in_progress') AS started,
         min(created_at) FILTER (status = 'done') AS finished,
         min(created_at) FILTER (status = 'picked_up') AS collected
  FROM booking_status_logs GROUP BY booking_id
), x AS (
  SELECT b.service_id, CAST(date_trunc('month', finished) AS DATE) AS month,
         date_diff('microsecond', started, finished) / 3.6e9 AS work,
         CASE WHEN collected >= finished THEN date_diff('microsecond', finished, collected) / 3.6e9 END AS pickup,
         coalesce(v.duration_hours, s.duration_hours) AS planned
  FROM l JOIN bookings b ON b.id = l.booking_id
  LEFT JOIN services s ON s.id = b.service_id LEFT JOIN service_variants v ON v.id = b.variant_id
  WHERE finished >= started
)
SELECT service_id, month, count(*) AS bookings, quantile_cont(work, 0.5) AS median_work_hours,
       quantile_cont(work, 0.9) AS p90_work_hours, count_if(work > planned) AS overruns,
       quantile_cont(pickup, 0.5) AS median_pickup_hours
FROM x GROUP BY ALL
