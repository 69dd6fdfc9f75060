-- Each household's 26 newest meal-log entries.
WITH log AS (SELECT DISTINCT ON (owner_id, entry_seq) * FROM meal_log),
r AS (SELECT owner_id, entry_seq, week_of,
             row_number() OVER (PARTITION BY owner_id ORDER BY week_of DESC, entry_seq DESC) AS rn
      FROM log)
SELECT owner_id, entry_seq, week_of, rn::INTEGER AS rn FROM r WHERE rn <= 26
