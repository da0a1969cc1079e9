-- Variants per service by price, admin form and staff (active only) form.
SELECT id AS variant_id, service_id, name, price, duration_hours, is_active,
       CAST(row_number() OVER (PARTITION BY service_id ORDER BY price NULLS LAST, id) AS INTEGER)
         AS admin_rank,
       CAST(CASE WHEN coalesce(is_active, FALSE) THEN
         row_number() OVER (PARTITION BY service_id, coalesce(is_active, FALSE)
                            ORDER BY price NULLS LAST, id) END AS INTEGER) AS staff_rank
FROM service_variants
