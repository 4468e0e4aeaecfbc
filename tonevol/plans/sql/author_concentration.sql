-- The 20 most active authors by distinct posts and their share of all distinct posts.
WITH posts AS (
    SELECT post_id, any_value(author) AS author, any_value(collected_at) AS collected_at
    FROM social_posts GROUP BY post_id
), per AS (
    SELECT author, count(*) AS n_posts, min(collected_at) AS first_collected, max(collected_at) AS last_collected
    FROM posts GROUP BY author
)
SELECT CAST(row_number() OVER (ORDER BY n_posts DESC, author) AS INTEGER) AS rank, author, n_posts,
       n_posts / (SELECT count(*) FROM posts)::DOUBLE AS share, first_collected, last_collected
FROM per
ORDER BY n_posts DESC, author
LIMIT 20
