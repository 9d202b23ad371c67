-- uses: _uploads_joined, _developed_joined, _cutouts_joined
SELECT 'uploads' AS stage, batch FROM _uploads_joined WHERE empty_lts
UNION ALL SELECT 'developed', batch FROM _developed_joined WHERE empty_lts
UNION ALL SELECT 'cutouts', batch FROM _cutouts_joined WHERE empty_lts
