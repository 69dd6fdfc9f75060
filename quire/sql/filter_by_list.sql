-- Events whose title is one of the pasted lines.
SELECT event_id, calendar_id, title FROM calendar_entries
WHERE title IN ('Dentist', 'Yoga', 'Gym', 'Book club')
