-- Smallest user id reachable from each user through undirected comment edges (itself when isolated).
WITH RECURSIVE u AS (SELECT DISTINCT id FROM users),
p AS (SELECT DISTINCT id, owner_user_id FROM posts),
c AS (SELECT DISTINCT * FROM comments),
d AS (SELECT DISTINCT c.user_id AS a, p.owner_user_id AS b
      FROM c JOIN p ON c.post_id = p.id
      WHERE c.user_id IN (SELECT id FROM u) AND p.owner_user_id IN (SELECT id FROM u)
        AND c.user_id <> p.owner_user_id),
e AS (SELECT a, b FROM d UNION SELECT b, a FROM d),
r(node, label) AS (SELECT id, id FROM u UNION SELECT e.b, r.label FROM r JOIN e ON r.node = e.a)
SELECT node AS user_id, min(label) AS component_id FROM r GROUP BY node
