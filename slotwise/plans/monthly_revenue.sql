-- One payment per confirmed booking: its latest paid one.
WITH p AS (
  SELECT * FROM payments WHERE status = 'paid' AND booking_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY created_at DESC NULLS LAST, id DESC) = 1
)
SELECT b.service_id, CAST(date_trunc('month', coalesce(a.date, CAST(b.created_at AS DATE))) AS DATE) AS month,
       count(*) AS bookings, count(*) - count(p.id) AS unpaid,
       CAST(coalesce(sum(p.amount), 0) AS DECIMAL(20, 2)) AS billed,
       CAST(coalesce(sum(p.amount), 0) - coalesce(sum(p.remaining_balance), 0) AS DECIMAL(20, 2)) AS collected,
       CAST(coalesce(sum(p.remaining_balance), 0) AS DECIMAL(20, 2)) AS owed
FROM bookings b LEFT JOIN p ON p.booking_id = b.id LEFT JOIN availability a ON a.id = b.availability_id
WHERE b.booking_status = 'confirmed' GROUP BY ALL
