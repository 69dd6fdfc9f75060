-- Each calendar's distinct locations in code-point order, joined by a comma and a space.
SELECT calendar_id,
       string_agg(DISTINCT location, ', ' ORDER BY location COLLATE "C") AS listed,
       count(DISTINCT location)::BIGINT AS n_locations
FROM calendar_entries GROUP BY calendar_id
