-- uses: site_allowlist, developed_folder_filter
SELECT DISTINCT batch FROM site_allowlist WHERE stage = 'uploads'
INTERSECT
SELECT DISTINCT batch FROM developed_folder_filter
