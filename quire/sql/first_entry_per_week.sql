-- First saved meal-log entry per household and week, with the number of saves.
WITH log AS (SELECT DISTINCT ON (owner_id, entry_seq) * FROM meal_log)
SELECT owner_id, week_of, min(entry_seq)::BIGINT AS entry_seq, count(*)::BIGINT AS n_saved
FROM log GROUP BY owner_id, week_of
