-- Weekday slots for the next 30 days of every active service, skipping existing ones.
WITH days AS (
  SELECT CAST(d AS DATE) AS date
  FROM generate_series(DATE '2024-01-16', DATE '2024-02-14', INTERVAL 1 DAY) g(d)
  WHERE dayofweek(d) BETWEEN 1 AND 5
)
SELECT s.id AS service_id, days.date, CAST(3 AS INTEGER) AS capacity, TRUE AS is_open
FROM services s CROSS JOIN days
WHERE s.is_active
  AND NOT EXISTS (SELECT 1 FROM availability a WHERE a.service_id = s.id AND a.date = days.date)
