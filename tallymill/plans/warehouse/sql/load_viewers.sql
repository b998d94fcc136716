SELECT
    max(viewers.user_id) OVER () + row_number() OVER (ORDER BY viewers.user_id) AS user_id,
    viewers.user_id AS source_user_id,
    username,
    age_group,
    region
FROM viewers
