-- Verdict per service and variant as an unforced creation request.
SELECT 'service' AS kind, id AS row_id,
       CASE WHEN name IS NULL OR name = '' OR price IS NULL OR price = 0 THEN 'REQUIRED'
            WHEN price < 0 THEN 'NEGATIVE_PRICE' ELSE 'OK' END AS verdict
FROM services
UNION ALL
SELECT 'variant', v.id,
       CASE WHEN v.name IS NULL OR v.name = '' OR v.price IS NULL OR v.price = 0 THEN 'REQUIRED'
            WHEN v.duration_hours > s.duration_hours THEN 'VARIANT_DURATION_EXCEEDS'
            ELSE 'OK' END
FROM service_variants v LEFT JOIN services s ON s.id = v.service_id
