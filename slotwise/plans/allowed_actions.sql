-- Staff action flags per confirmed booking.
WITH lp AS (
  SELECT booking_id, arg_max(is_fully_paid, (created_at, id)) AS is_fully_paid
  FROM payments WHERE booking_id IS NOT NULL GROUP BY booking_id
)
SELECT b.id AS booking_id,
       coalesce(b.status = 'pending', FALSE) AS can_start,
       coalesce(b.status = 'in_progress', FALSE) AS can_finish,
       coalesce(b.status = 'done', FALSE) AS can_pick_up,
       coalesce(b.status IN ('pending', 'in_progress'), FALSE) AS can_change_variant,
       (NOT coalesce(lp.is_fully_paid, FALSE)) AND b.status IS DISTINCT FROM 'picked_up' AS can_settle,
       NOT coalesce(a.date = DATE '2024-01-15', FALSE) AS date_mismatch
FROM bookings b
LEFT JOIN lp ON lp.booking_id = b.id
LEFT JOIN availability a ON a.id = b.availability_id
WHERE b.booking_status = 'confirmed'
