-- Stored codes normalized as the tracking page does.
WITH n AS (
  SELECT id AS booking_id, reference_code,
         regexp_replace(upper(reference_code), '[^A-Z0-9-]', '', 'g') AS c
  FROM bookings WHERE reference_code IS NOT NULL
), m AS (
  SELECT booking_id, reference_code,
         CASE WHEN c LIKE 'HRC%' AND NOT contains(c, '-') THEN 'HRC-' || substr(c, 4)
              ELSE c END AS normalized
  FROM n
)
SELECT booking_id, reference_code, normalized,
       regexp_full_match(normalized, 'HRC-[A-Z0-9]{8}') AS valid
FROM m
