-- Hold requests screened against two-hour blocks from every third-or-later strike.
WITH RECURSIVE e AS (
  SELECT DISTINCT ON (command_id) command_id, ts, ip_address, user_id
  FROM abandon_events ORDER BY command_id
), k AS (
  SELECT command_id, 'ip' AS key_type, ip_address AS key, ts FROM e WHERE ip_address IS NOT NULL
  UNION ALL
  SELECT command_id, 'user', user_id, ts FROM e WHERE user_id IS NOT NULL
), o AS (
  SELECT *, row_number() OVER (PARTITION BY key_type, key ORDER BY ts, command_id) AS rn FROM k
), r AS (
  SELECT key_type, key, rn, command_id, ts, ts AS window_start, 1 AS strike FROM o WHERE rn = 1
  UNION ALL
  SELECT o.key_type, o.key, o.rn, o.command_id, o.ts,
         CASE WHEN o.ts < r.window_start + INTERVAL 1 HOUR THEN r.window_start ELSE o.ts END,
         CASE WHEN o.ts < r.window_start + INTERVAL 1 HOUR THEN r.strike + 1 ELSE 1 END
  FROM r JOIN o ON o.key_type = r.key_type AND o.key = r.key AND o.rn = r.rn + 1
), blocks AS (
  SELECT key_type, key, ts AS bf, ts + INTERVAL 2 HOUR AS bu FROM r WHERE strike >= 3
), q AS (
  SELECT DISTINCT ON (command_id) * FROM hold_requests ORDER BY command_id
), q2 AS (
  SELECT command_id, ts, user_id,
    CASE WHEN forwarded_for IS NULL
              OR regexp_replace(split_part(forwarded_for, ',', 1), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = ''
         THEN remote_address
         ELSE regexp_replace(split_part(forwarded_for, ',', 1), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')
    END AS client_ip
  FROM q
), s AS (
  SELECT q2.*,
    (SELECT max(bu) FROM blocks WHERE key_type = 'ip' AND key = q2.client_ip AND bf <= q2.ts AND q2.ts < bu) AS ip_until,
    (SELECT max(bu) FROM blocks WHERE key_type = 'user' AND key = q2.user_id AND bf <= q2.ts AND q2.ts < bu) AS user_until
  FROM q2
)
SELECT command_id, ip_until IS NULL AND user_until IS NULL AS accepted,
       CASE WHEN ip_until IS NOT NULL THEN 'ip_blocked' WHEN user_until IS NOT NULL THEN 'user_blocked' END AS reason,
       client_ip,
       CAST(ceil((epoch_us(coalesce(ip_until, user_until)) - epoch_us(ts)) / 60000000.0) AS INTEGER) AS minutes_left,
       CASE WHEN ip_until IS NULL AND user_until IS NULL THEN
         substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' ||
         substr(h, 17, 4) || '-' || substr(h, 21, 12) END AS booking_id
FROM (SELECT *, sha256('hold|' || CAST(command_id AS VARCHAR)) AS h FROM s)
