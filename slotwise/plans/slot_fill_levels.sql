-- Per service and month: slot, capacity and fill counts.
WITH booked AS (
  SELECT availability_id, count(*) AS booked
  FROM bookings WHERE booking_status IN ('locked', 'confirmed')
  GROUP BY availability_id
), occ AS (
  SELECT a.service_id, CAST(date_trunc('month', a.date) AS DATE) AS month, a.is_open,
         a.capacity, coalesce(b.booked, 0) AS booked
  FROM availability a LEFT JOIN booked b ON b.availability_id = a.id
)
SELECT service_id, month,
       CAST(count(*) AS BIGINT) AS slots,
       CAST(count(*) FILTER (WHERE is_open) AS BIGINT) AS open_slots,
       CAST(coalesce(sum(capacity), 0) AS BIGINT) AS capacity_total,
       CAST(sum(booked) AS BIGINT) AS booked,
       CAST(count(*) FILTER (WHERE booked = 0) AS BIGINT) AS empty_slots,
       CAST(count(*) FILTER (WHERE booked > 0 AND booked = capacity) AS BIGINT) AS full_slots,
       CAST(count(*) FILTER (WHERE booked > capacity) AS BIGINT) AS overbooked_slots,
       CASE WHEN coalesce(sum(capacity), 0) = 0 THEN NULL
            ELSE CAST(sum(booked) AS DOUBLE) / CAST(sum(capacity) AS DOUBLE) END AS fill_ratio
FROM occ GROUP BY service_id, month
