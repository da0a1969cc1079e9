-- Contact of each booking: guest entry unless blank, else the account's.
SELECT b.id AS booking_id,
  CASE WHEN b.guest_name IS NULL OR regexp_full_match(b.guest_name, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*')
       THEN u.name ELSE b.guest_name END AS contact_name,
  CASE WHEN b.guest_email IS NULL OR regexp_full_match(b.guest_email, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*')
       THEN u.email ELSE b.guest_email END AS contact_email,
  CASE WHEN b.guest_phone IS NULL OR regexp_full_match(b.guest_phone, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*')
       THEN u.phone ELSE b.guest_phone END AS contact_phone
FROM bookings b LEFT JOIN users u ON u.id = b.user_id
