SELECT age_group, region, count(*) AS user_count
FROM viewers
WHERE age_group IN ('30s', '40s', '50s', '60+')
GROUP BY age_group, region
