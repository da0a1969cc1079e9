-- Totals paid and outstanding over all payments and over paid ones.
SELECT 'all' AS scope, CAST(count(*) AS BIGINT) AS payment_count,
       CAST(coalesce(sum(coalesce(amount_paid, 0)), 0) AS DECIMAL(20, 2)) AS total_paid,
       CAST(coalesce(sum(coalesce(remaining_balance, 0)), 0) AS DECIMAL(20, 2)) AS total_outstanding
FROM payments
UNION ALL
SELECT 'paid_only', CAST(count(*) AS BIGINT),
       CAST(coalesce(sum(coalesce(amount_paid, 0)), 0) AS DECIMAL(20, 2)),
       CAST(coalesce(sum(coalesce(remaining_balance, 0)), 0) AS DECIMAL(20, 2))
FROM payments WHERE status = 'paid'
