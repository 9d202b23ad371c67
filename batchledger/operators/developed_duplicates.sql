-- uses: lts_developed_details
SELECT path, batch, images, metadata, meta_masks, HasMatching, UnProcessed, FormatType,
       ImagesFolderSizeGiB, MetadataFolderSizeGiB, MetaMasksFolderSizeGiB
FROM (SELECT *, count(*) OVER (PARTITION BY batch) AS copies FROM lts_developed_details) t
WHERE copies > 1
