-- A person's smallest id has no smaller neighbour, so the search starts from such ids only.
WITH RECURSIVE edges AS (
    SELECT user_id AS a, coalesce(linked_user_id, user_id) AS b FROM user_links
    UNION
    SELECT linked_user_id, user_id FROM user_links WHERE linked_user_id IS NOT NULL
), reached AS (
    SELECT a AS origin, a AS user_id FROM edges GROUP BY a HAVING min(b) >= a
    UNION
    SELECT origin, b FROM reached JOIN edges ON a = user_id WHERE b > origin
)
SELECT user_id, min(origin) AS person_id, count(*) OVER (PARTITION BY min(origin)) AS id_count
FROM reached
GROUP BY user_id
