-- The latest arrival of each path.
SELECT *
FROM landed_files
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC, arrival_id DESC) = 1
