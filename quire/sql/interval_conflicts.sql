-- Up to ten other overlapping timed events on the same calendar for every timed event.
WITH q AS (SELECT * FROM calendar_entries WHERE NOT all_day AND end_ts IS NOT NULL AND end_ts > start_ts),
p AS (
  SELECT p.event_id AS probe_id, e.event_id, e.title, e.start_ts, e.end_ts, e.link,
         row_number() OVER (PARTITION BY p.event_id ORDER BY e.start_ts, e.event_id) AS rn
  FROM q p JOIN q e ON e.calendar_id = p.calendar_id AND e.event_id <> p.event_id
   AND e.start_ts < p.end_ts AND e.end_ts > p.start_ts)
SELECT probe_id, rn::INTEGER AS rn, event_id, coalesce(title, 'Untitled') AS title,
       strftime(start_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS start,
       strftime(end_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS "end", link
FROM p WHERE rn <= 10
