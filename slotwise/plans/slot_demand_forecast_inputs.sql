-- Demand per slot, by service and weekday of the slot (0 is Sunday).
WITH x AS (
  SELECT a.service_id, dayofweek(a.date) AS weekday, a.id AS slot, b.id,
         b.id IS NOT NULL AND b.is_walkin IS NOT TRUE AS held,
         b.id IN (SELECT booking_id FROM abandon_events) AS abandoned,
         b.booking_status = 'confirmed' AS confirmed
  FROM availability a LEFT JOIN bookings b ON b.availability_id = a.id
), g AS (
  SELECT service_id, CAST(weekday AS INTEGER) AS weekday, count(DISTINCT slot) AS slots, count_if(held) AS holds,
         count_if(abandoned) AS abandons, count_if(confirmed) AS confirmations
  FROM x GROUP BY ALL
)
SELECT *, holds / slots AS holds_per_slot, abandons / slots AS abandons_per_slot,
       confirmations / slots AS confirmations_per_slot
FROM g
