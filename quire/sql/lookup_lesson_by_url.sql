-- Lessons found through the 32-hex page key in each lesson's page URL.
WITH p AS (
  SELECT lesson_id AS probe_id,
         replace(split_part(regexp_replace(page_url, '/$', ''), '?', 1), '-', '') AS u
  FROM lessons),
k AS (SELECT probe_id, regexp_extract(u, '[0-9a-f]{32,}') AS run FROM p),
key AS (SELECT probe_id, CASE WHEN run <> '' THEN right(run, 32) END AS page_key FROM k),
l AS (SELECT replace(page_id, '-', '') AS page_key, min(lesson_id) AS lesson_id FROM lessons
      WHERE page_id IS NOT NULL GROUP BY 1)
SELECT key.probe_id, key.page_key,
       CASE WHEN key.page_key IS NULL THEN 'bad_url' WHEN l.lesson_id IS NULL THEN 'not_found' ELSE 'found' END
         AS status,
       l.lesson_id, lessons.title
FROM key LEFT JOIN l ON key.page_key = l.page_key LEFT JOIN lessons ON lessons.lesson_id = l.lesson_id
