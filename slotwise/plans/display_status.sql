-- Status shown per booking with staff and public labels.
WITH s AS (
  SELECT id AS booking_id,
         CASE WHEN booking_status = 'confirmed' THEN coalesce(status, 'confirmed')
              ELSE booking_status END AS shown
  FROM bookings
)
SELECT booking_id, shown,
       CASE shown WHEN 'pending' THEN 'Pending' WHEN 'in_progress' THEN 'In Progress'
                  WHEN 'done' THEN 'Done' WHEN 'picked_up' THEN 'Picked Up' ELSE shown END
         AS staff_label,
       CASE shown WHEN 'in_progress' THEN 'In Progress' WHEN 'done' THEN 'Service Complete'
                  WHEN 'picked_up' THEN 'Picked Up' ELSE 'Booking Confirmed' END AS public_label
FROM s
