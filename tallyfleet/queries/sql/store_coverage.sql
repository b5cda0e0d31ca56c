-- uses: map_content_stores
SELECT DISTINCT source_ip, ipfs_path,
       count(*) OVER (PARTITION BY source_ip, ipfs_path) AS source_count,
       count(*) OVER machine AS machine_sources,
       count(ipfs_path) OVER machine AS machine_mapped,
       count(*) FILTER (ipfs_path IS NULL) OVER machine AS machine_missing,
       count(DISTINCT ipfs_path) OVER machine AS machine_stores
FROM map_content_stores
WINDOW machine AS (PARTITION BY source_ip)
