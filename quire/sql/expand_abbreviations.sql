-- Whole-token shorthand expansion of request titles and notes, with the number of replacements.
WITH d(k, v) AS (VALUES ('w/', 'with'), ('appt', 'appointment'), ('tmrw', 'tomorrow'), ('pls', 'please'),
                        ('mtg', 'meeting')),
m AS (SELECT map(list(k), list(v)) AS m FROM d)
SELECT request_id,
       CASE WHEN title IS NOT NULL THEN array_to_string(list_transform(string_split(title, ' '),
            lambda t: coalesce(m[t], t)), ' ') END AS title,
       CASE WHEN notes IS NOT NULL THEN array_to_string(list_transform(string_split(notes, ' '),
            lambda t: coalesce(m[t], t)), ' ') END AS notes,
       (coalesce(len(list_filter(string_split(title, ' '), lambda t: m[t] IS NOT NULL)), 0)
        + coalesce(len(list_filter(string_split(notes, ' '), lambda t: m[t] IS NOT NULL)), 0))::INTEGER
         AS n_expanded
FROM event_requests, m
