-- Typed codes (stored codes and their lower case) resolved in staff and tracking forms.
WITH typed AS (
  SELECT reference_code AS typed_code FROM bookings WHERE reference_code IS NOT NULL
  UNION
  SELECT lower(reference_code) FROM bookings WHERE reference_code IS NOT NULL
), m AS (
  SELECT t.typed_code, b.id AS booking_id,
         (upper(t.typed_code) = b.reference_code AND coalesce(b.booking_status = 'confirmed', false)) AS staff_match,
         (t.typed_code = b.reference_code) AS track_match
  FROM typed t JOIN bookings b ON upper(t.typed_code) = upper(b.reference_code)
)
SELECT * FROM m WHERE staff_match OR track_match
