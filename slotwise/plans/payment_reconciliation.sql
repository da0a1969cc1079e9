-- Callbacks per payment against the payment records.
WITH e AS (
  SELECT DISTINCT ON (command_id) * FROM payment_events ORDER BY command_id
), c AS (
  SELECT external_id, count_if(status IS NOT DISTINCT FROM 'PAID') AS paid,
         count_if(status IS DISTINCT FROM 'PAID') AS other
  FROM e WHERE external_id IS NOT NULL GROUP BY external_id
), r AS (
  SELECT coalesce(p.id, c.external_id) AS payment_id, p.id, p.booking_id, coalesce(c.paid, 0) AS paid,
         coalesce(c.other, 0) AS other, p.amount_paid, p.status, p.paid_at
  FROM payments p FULL JOIN c ON c.external_id = p.id
  WHERE c.external_id IS NOT NULL OR p.gateway_invoice_id IS NOT NULL
)
SELECT payment_id, booking_id, paid AS paid_callbacks, other AS other_callbacks, amount_paid,
       CASE WHEN id IS NULL THEN 'unknown_payment'
            WHEN paid > 0 THEN CASE
              WHEN NOT EXISTS (SELECT 1 FROM bookings b WHERE b.id = r.booking_id AND b.booking_status = 'confirmed')
                THEN 'not_confirmed'
              WHEN EXISTS (SELECT 1 FROM r o WHERE o.booking_id = r.booking_id AND o.id <> r.id AND o.paid > 0)
                THEN 'paid_twice'
              WHEN status IS DISTINCT FROM 'paid' THEN 'not_booked' ELSE 'matched' END
            WHEN status IS DISTINCT FROM 'paid' THEN 'open'
            WHEN paid_at IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payment_events f WHERE f.ts <= r.paid_at)
              THEN 'before_feed'
            ELSE 'no_paid_callback' END AS outcome
FROM r
