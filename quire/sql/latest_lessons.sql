-- Per author, the three newest lessons with edited text.
SELECT author_id, rn::INTEGER AS rn, lesson_id, lesson_date, title FROM (
  SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY lesson_date DESC, lesson_id) AS rn
  FROM lessons WHERE coalesce(final_edited, '') <> '') WHERE rn <= 3
