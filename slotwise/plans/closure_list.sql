-- Closures newest first with weekday name or date.
SELECT id AS closure_id, type, day_of_week, date, reason,
       CASE WHEN type = 'recurring' THEN
              CASE day_of_week WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday'
                WHEN 3 THEN 'Wednesday' WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday'
                WHEN 6 THEN 'Saturday' END
            ELSE strftime(date, '%Y-%m-%d') END AS label,
       CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS INTEGER) AS position
FROM closed_dates
