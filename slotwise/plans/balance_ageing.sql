-- Outstanding balances by age of the slot; all six buckets.
WITH ob AS (
WITH lp AS (
  SELECT booking_id,
         arg_max(id, (created_at, id)) AS payment_id,
         arg_max(remaining_balance, (created_at, id)) AS remaining_balance,
         arg_max(amount_paid, (created_at, id)) AS amount_paid,
         arg_max(amount, (created_at, id)) AS amount,
         arg_max(is_fully_paid, (created_at, id)) AS is_fully_paid
  FROM payments WHERE booking_id IS NOT NULL GROUP BY booking_id
)
SELECT b.id AS booking_id, b.user_id, b.reference_code, b.status, a.date AS slot_date,
       lp.payment_id, lp.remaining_balance, lp.amount_paid, lp.amount
FROM bookings b
JOIN lp ON lp.booking_id = b.id
LEFT JOIN availability a ON a.id = b.availability_id
WHERE b.booking_status = 'confirmed'
  AND (b.status IS NULL OR b.status NOT IN ('picked_up', 'cancelled'))
  AND NOT coalesce(lp.is_fully_paid, FALSE) AND lp.remaining_balance > 0
), s AS (
  SELECT remaining_balance AS owed, date_diff('day', slot_date, DATE '2024-01-15') AS age FROM ob
), g AS (
  SELECT CASE WHEN age IS NULL THEN 'no_date' WHEN age <= 0 THEN 'not_due' WHEN age <= 30 THEN '1-30'
              WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE 'over_90' END AS bucket, owed
  FROM s
)
SELECT v.bucket, count(g.bucket) AS bookings, CAST(coalesce(sum(owed), 0) AS DECIMAL(20, 2)) AS balance
FROM (VALUES ('not_due'), ('1-30'), ('31-60'), ('61-90'), ('over_90'), ('no_date')) v(bucket)
LEFT JOIN g ON g.bucket = v.bucket GROUP BY v.bucket
