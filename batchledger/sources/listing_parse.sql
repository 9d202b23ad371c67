-- uses: _listing_parsed
SELECT stage, path, size_bytes FROM _listing_parsed WHERE reason IS NULL
