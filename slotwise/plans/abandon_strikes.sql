-- Strike numbering by a sequential fold per key (recursive), one-hour fixed windows.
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
)
SELECT command_id, key_type, key, window_start, CAST(strike AS INTEGER) AS strike,
       strike = 2 AS warn, strike >= 3 AS blocks
FROM r
