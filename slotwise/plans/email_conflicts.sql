-- Accounts whose trimmed, lower-cased email is held by another account.
WITH u AS (
  SELECT id AS user_id, email,
         lower(regexp_replace(email, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) AS normalized_email
  FROM users
)
SELECT a.user_id, a.email, a.normalized_email, CAST(count(*) AS BIGINT) AS others
FROM u a JOIN u b ON a.normalized_email = b.normalized_email AND a.user_id <> b.user_id
GROUP BY a.user_id, a.email, a.normalized_email
