-- uses: _uploads_joined
SELECT batch, path_lts, raw_count_lts, jpg_count_lts, developed_lts_loc, totalSizeGiB_lts, IsPreprocessed_lts,
       path_az, raw_count_az, jpg_count_az, totalSizeGiB_az, IsPreprocessed_az
FROM _uploads_joined WHERE NOT empty_lts
