-- Each plan request's planned weekdays, minus nights out, with busy flags and the request season.
WITH r AS (
  SELECT *, CASE WHEN start_date IS NOT NULL
                 THEN start_date - ((dayofweek(start_date) + 6) % 7)::INTEGER
                 ELSE as_of + (7 - ((dayofweek(as_of) + 6) % 7))::INTEGER END AS week_of
  FROM plan_requests),
d AS (SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'))
      AS t(day_no, day))
SELECT request_id, owner_id, week_of::DATE AS week_of, day_no::INTEGER AS day_no, day,
       (week_of + (day_no - 1))::DATE AS date,
       coalesce(list_contains(busy_nights, day), false) AS busy,
       CASE WHEN month(as_of) BETWEEN 3 AND 8 THEN 'spring-summer' ELSE 'fall-winter' END AS season
FROM r, d
WHERE NOT coalesce(list_contains(eating_out, day), false)
