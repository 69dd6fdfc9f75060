-- Rank of each event's start within its calendar, with gaps after ties.
SELECT event_id, calendar_id, start_ts,
       rank() OVER (PARTITION BY calendar_id ORDER BY start_ts)::BIGINT AS ranking
FROM calendar_entries
