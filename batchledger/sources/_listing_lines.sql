-- uses:
-- Every listing row of a known container with its stage; repeats kept.
SELECT CASE container
         WHEN 'field-uploads' THEN 'uploads'
         WHEN 'field-developed-images' THEN 'developed'
         WHEN 'field-cutouts' THEN 'cutouts'
       END AS stage,
       line
FROM object_listing
WHERE container IN ('field-uploads', 'field-developed-images', 'field-cutouts') AND line IS NOT NULL
