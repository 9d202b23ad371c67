-- uses: site_allowlist, developed_folder_filter
SELECT DISTINCT batch FROM site_allowlist WHERE stage = 'uploads'
EXCEPT
SELECT DISTINCT batch FROM developed_folder_filter
