-- Client address per hold request: first forwarded-for entry, else the socket address.
WITH r AS (
  SELECT DISTINCT ON (command_id) command_id, forwarded_for, remote_address
  FROM hold_requests ORDER BY command_id
), f AS (
  SELECT command_id, remote_address,
         regexp_replace(split_part(forwarded_for, ',', 1), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS first
  FROM r
)
SELECT command_id, CASE WHEN first IS NULL OR first = '' THEN remote_address ELSE first END AS client_ip
FROM f
