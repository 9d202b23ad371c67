-- uses: dedupe_developed, cloud_developed_details
SELECT coalesce(l.batch, a.batch) AS batch,
       l.path AS path_lts, l.images AS images_lts, l.metadata AS metadata_lts, l.meta_masks AS meta_masks_lts,
       l.UnProcessed AS UnProcessed_lts,
       a.path AS path_az, a.images AS images_az, a.metadata AS metadata_az, a.meta_masks AS meta_masks_az,
       a.UnProcessed AS UnProcessed_az,
       l.ImagesFolderSizeGiB AS ImagesFolderSizeGiB_lts, l.MetadataFolderSizeGiB AS MetadataFolderSizeGiB_lts,
       l.MetaMasksFolderSizeGiB AS MetaMasksFolderSizeGiB_lts,
       a.ImagesFolderSizeGiB AS ImagesFolderSizeGiB_az, a.MetadataFolderSizeGiB AS MetadataFolderSizeGiB_az,
       a.MetaMasksFolderSizeGiB AS MetaMasksFolderSizeGiB_az,
       coalesce(l.path IS NOT NULL AND l.images = 0 AND l.metadata = 0 AND l.meta_masks = 0, false) AS empty_lts
FROM dedupe_developed l FULL OUTER JOIN cloud_developed_details a ON l.batch = a.batch
