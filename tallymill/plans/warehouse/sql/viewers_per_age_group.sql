SELECT age_group, count(*) AS user_count FROM viewers GROUP BY age_group
