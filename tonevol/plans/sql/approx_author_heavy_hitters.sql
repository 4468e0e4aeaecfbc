-- Authors with at least 0.75% of all distinct posts (between the 0.5% floor and the 1% target).
WITH posts AS (
    SELECT post_id, any_value(author) AS author FROM social_posts GROUP BY post_id
), per AS (
    SELECT author, count(*) AS n_posts_est FROM posts GROUP BY author
), total AS (SELECT count(*) AS n_total FROM posts)
SELECT author, n_posts_est, n_posts_est / n_total::DOUBLE AS share_est, n_total
FROM per, total
WHERE n_posts_est / n_total::DOUBLE >= 0.0075
