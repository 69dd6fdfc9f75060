-- Length verdict per lesson from its edited text, else its draft.
WITH g AS (
  SELECT lesson_id,
         CASE WHEN coalesce(final_edited, '') <> '' THEN 'final_edited'
              WHEN coalesce(draft, '') <> '' THEN 'draft' END AS source,
         CASE WHEN coalesce(final_edited, '') <> '' THEN final_edited
              WHEN coalesce(draft, '') <> '' THEN draft ELSE '' END AS t
  FROM lessons)
SELECT lesson_id, source, length(t)::BIGINT AS n_chars,
       length(regexp_extract_all(t, '\S+'))::BIGINT AS n_words,
       CASE WHEN source IS NULL THEN 'missing' WHEN length(t) < 13000 THEN 'too_short'
            WHEN length(t) <= 17000 THEN 'in_range' ELSE 'needs_cut' END AS verdict
FROM g
