-- Active services with active variants nested by price.
WITH v AS (
  SELECT service_id,
         list({'variant_id': id, 'name': name, 'price': price, 'duration_hours': duration_hours}
              ORDER BY price, id) AS variants
  FROM service_variants WHERE is_active GROUP BY service_id
)
SELECT s.id AS service_id, s.name, s.description, s.price, s.duration_hours, s.image_url,
       s.created_at, v.variants
FROM services s LEFT JOIN v ON v.service_id = s.id
WHERE s.is_active
