-- Vault rows whose path occurs more than once, with the count.
SELECT note_id, path, count(*) OVER (PARTITION BY path)::BIGINT AS dupcnt
FROM vault_notes QUALIFY dupcnt > 1
