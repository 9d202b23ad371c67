-- uses: _listing_lines
SELECT DISTINCT stage, line FROM _listing_lines
