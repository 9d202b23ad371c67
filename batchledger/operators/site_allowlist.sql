-- uses: cloud_batch_key
SELECT k.stage, k.path, k.batch, k.state, k.size_bytes
FROM cloud_batch_key k
WHERE k.state IN (SELECT state FROM sites WHERE on_site_list)
