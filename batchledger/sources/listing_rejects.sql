-- uses: _listing_parsed
SELECT stage, line, reason FROM _listing_parsed WHERE reason IS NOT NULL
