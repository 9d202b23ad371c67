-- uses: lts_cutout_details
SELECT batch FROM lts_cutout_details GROUP BY batch HAVING count(*) > 1
