-- uses: lts_developed_details
WITH ranked AS (
  SELECT d.*, count(*) OVER (PARTITION BY d.batch) AS copies,
         row_number() OVER (PARTITION BY d.batch
                            ORDER BY d.images + d.metadata + d.meta_masks DESC, l.location_rank, d.path) AS pick
  FROM lts_developed_details d LEFT JOIN archive_locations l ON l.location = d.path
)
SELECT path, batch, images, metadata, meta_masks, HasMatching, UnProcessed, FormatType,
       ImagesFolderSizeGiB, MetadataFolderSizeGiB, MetaMasksFolderSizeGiB
FROM ranked WHERE copies = 1 OR (copies = 2 AND pick = 1)
