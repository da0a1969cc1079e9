-- Per service and month of creation: how holds ended.
SELECT service_id, CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS bookings,
       CAST(count(*) FILTER (WHERE booking_status = 'locked') AS BIGINT) AS held,
       CAST(count(*) FILTER (WHERE booking_status = 'expired') AS BIGINT) AS expired,
       CAST(count(*) FILTER (WHERE booking_status = 'confirmed') AS BIGINT) AS confirmed,
       CAST(count(*) FILTER (WHERE booking_status = 'confirmed' AND status = 'cancelled') AS BIGINT)
         AS cancelled,
       CAST(count(*) FILTER (WHERE booking_status = 'confirmed' AND status = 'picked_up') AS BIGINT)
         AS picked_up,
       CAST(count(*) FILTER (WHERE coalesce(is_walkin, FALSE)) AS BIGINT) AS walkins,
       CAST(count(*) FILTER (WHERE booking_status = 'confirmed') AS DOUBLE) / CAST(count(*) AS DOUBLE)
         AS confirm_rate
FROM bookings GROUP BY ALL
