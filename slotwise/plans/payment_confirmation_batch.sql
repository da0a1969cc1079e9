-- Gateway callbacks: confirm each paid booking once, with code and queue number.
WITH e AS (
  SELECT DISTINCT ON (command_id) command_id, ts, external_id, status
  FROM payment_events ORDER BY command_id
), j AS (
  SELECT e.command_id, e.ts, e.status, p.id AS pid, p.booking_id, b.booking_status,
         b.availability_id
  FROM e LEFT JOIN payments p ON p.id = e.external_id
  LEFT JOIN bookings b ON b.id = p.booking_id
), v AS (
  SELECT *,
    CASE WHEN status IS DISTINCT FROM 'PAID' THEN 'ignored'
         WHEN pid IS NULL THEN 'unknown_payment'
         WHEN booking_status = 'confirmed' THEN 'already_confirmed'
         ELSE 'candidate' END AS v0
  FROM j
), r AS (
  SELECT *, CASE WHEN v0 = 'candidate' THEN
              row_number() OVER (PARTITION BY v0, booking_id ORDER BY ts, command_id) END AS rn
  FROM v
), base AS (
  SELECT availability_id, max(queue_number) AS base FROM bookings
  WHERE booking_status = 'confirmed' AND availability_id IS NOT NULL GROUP BY availability_id
), conf AS (
  SELECT r.command_id,
         CASE WHEN r.availability_id IS NULL THEN 1 ELSE coalesce(base.base, 0)
              + row_number() OVER (PARTITION BY r.availability_id ORDER BY r.ts, r.booking_id) END
           AS queue_number
  FROM r LEFT JOIN base ON base.availability_id = r.availability_id
  WHERE r.v0 = 'candidate' AND r.rn = 1
)
SELECT r.command_id, CASE WHEN r.pid IS NOT NULL THEN r.booking_id END AS booking_id,
       CASE WHEN r.v0 <> 'candidate' THEN r.v0 WHEN r.rn = 1 THEN 'confirmed' ELSE 'repeat' END
         AS verdict,
       CASE WHEN conf.command_id IS NOT NULL THEN coalesce(r.booking_status = 'expired', FALSE) END
         AS revived,
       CASE WHEN conf.command_id IS NOT NULL THEN 'HRC-' || upper(substr(r.booking_id, 1, 8)) END
         AS reference_code,
       CAST(conf.queue_number AS INTEGER) AS queue_number
FROM r LEFT JOIN conf ON conf.command_id = r.command_id
