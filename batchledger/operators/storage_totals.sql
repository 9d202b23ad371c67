-- uses: _uploads_joined, _developed_joined, _cutouts_joined
SELECT 'uploads' AS stage,
       coalesce(sum(coalesce(totalSizeGiB_lts, totalSizeGiB_az)), 0.0) / 1024.0 AS size_tib
FROM _uploads_joined WHERE NOT empty_lts
UNION ALL
SELECT 'developed',
       coalesce(sum(coalesce(ImagesFolderSizeGiB_lts, ImagesFolderSizeGiB_az, 0.0)
                    + coalesce(MetadataFolderSizeGiB_lts, MetadataFolderSizeGiB_az, 0.0)
                    + coalesce(MetaMasksFolderSizeGiB_lts, MetaMasksFolderSizeGiB_az, 0.0)), 0.0) / 1024.0
FROM _developed_joined WHERE NOT empty_lts
UNION ALL
SELECT 'cutouts',
       coalesce(sum(coalesce(jpg_size_gib_lts, jpg_size_gib_az, 0.0) + coalesce(png_size_gib_lts, png_size_gib_az, 0.0)
                    + coalesce(json_size_gib_lts, json_size_gib_az, 0.0)
                    + coalesce(mask_size_gib_lts, mask_size_gib_az, 0.0)), 0.0) / 1024.0
FROM _cutouts_joined WHERE NOT empty_lts
