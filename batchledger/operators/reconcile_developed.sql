-- uses: _developed_joined
SELECT batch, path_lts, images_lts, metadata_lts, meta_masks_lts, UnProcessed_lts,
       path_az, images_az, metadata_az, meta_masks_az, UnProcessed_az
FROM _developed_joined WHERE NOT empty_lts
