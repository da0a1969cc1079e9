-- Staff and admin accounts, newest first.
SELECT id AS user_id, name, email, phone, role, created_at,
       CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS INTEGER) AS position
FROM users WHERE role IN ('admin', 'staff')
