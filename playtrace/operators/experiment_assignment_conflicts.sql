-- Per game and test: users, users exposed to two or more groups, users with no group at all.
WITH per_user AS (
    SELECT game, ab_test, user_id, count(DISTINCT ab_group) AS g FROM experiment_exposures GROUP BY 1, 2, 3
)
SELECT game, ab_test, CAST(count(*) AS BIGINT) AS users,
       CAST(sum(CASE WHEN g >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS conflicted_users,
       CAST(sum(CASE WHEN g = 0 THEN 1 ELSE 0 END) AS BIGINT) AS unlabelled_users
FROM per_user GROUP BY 1, 2
