-- Newest 100 audit rows with the actor's name.
WITH top AS (
  SELECT * FROM audit_logs ORDER BY created_at DESC NULLS LAST, id LIMIT 100
)
SELECT t.id AS audit_id, t.created_at, t.user_id, u.name AS actor_name, t.action,
       t.target_table, t.target_id, t.details,
       CAST(row_number() OVER (ORDER BY t.created_at DESC NULLS LAST, t.id) AS INTEGER) AS rank
FROM top t LEFT JOIN users u ON u.id = t.user_id
