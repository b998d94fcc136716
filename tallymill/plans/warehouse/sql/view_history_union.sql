SELECT 'stored' AS origin, * FROM view_logs
UNION ALL BY NAME
SELECT 'update' AS origin, * EXCLUDE (update_id, run_no) FROM view_updates
