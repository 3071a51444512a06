-- Requests whose label is null or not in its dictionary, one row per offending field.
WITH @master_ctes@,
checks AS (
  SELECT 'location' AS request_kind, request_id, 'cuisine_type' AS field, cuisine_type AS value, 'cuisine_type' AS dict FROM location_requests
  UNION ALL SELECT 'location', request_id, 'restaurant_type', restaurant_type, 'restaurant_type' FROM location_requests
  UNION ALL SELECT 'cuisine', request_id, 'city', city, 'city' FROM cuisine_requests
  UNION ALL SELECT 'cuisine', request_id, 'area', area, 'area' FROM cuisine_requests
)
SELECT c.request_kind, c.request_id, c.field, c.value
FROM checks c
WHERE c.value IS NULL
   OR NOT EXISTS (SELECT 1 FROM dictionaries d WHERE d.column_name = c.dict AND d.label = c.value)
