-- uses: _status_core, version_lookup
SELECT s.batch, s.developed_lts, s.developed_azure,
       (coalesce(s.upload_lts, false) OR coalesce(s.upload_azure, false))
         AND (coalesce(s.developed_lts, false) OR coalesce(s.developed_azure, false))
         OR coalesce(s.developed_jpgs > 0, false) AS preprocessed,
       s.processed, s.state, s.date,
       CAST(s.developed_jpgs AS BIGINT) AS developed_jpgs, CAST(s.upload_raws AS BIGINT) AS upload_raws,
       s.upload_lts, s.upload_azure, s.cutouts_lts, s.cutouts_azure, v.bbot_version
FROM _status_core s JOIN version_lookup v USING (batch)
