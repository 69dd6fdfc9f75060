-- Where each audio stream stops: the chunk completing 31 consecutive quiet chunks.
WITH c AS (
  SELECT stream_id, seq,
         sqrt(list_sum(list_transform(samples, lambda x: x::DOUBLE * x::DOUBLE)) / len(samples)) AS rms
  FROM (SELECT *, row_number() OVER (PARTITION BY stream_id, seq ORDER BY captured_at) AS r FROM audio_chunks)
  WHERE r = 1),
w AS (
  SELECT *, sum(CASE WHEN rms < 0.01 THEN 1 ELSE 0 END)
              OVER (PARTITION BY stream_id ORDER BY seq ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS q,
         row_number() OVER (PARTITION BY stream_id ORDER BY seq) AS n
  FROM c)
SELECT stream_id, min(CASE WHEN q = 31 THEN seq END)::BIGINT AS stop_seq,
       coalesce(min(CASE WHEN q = 31 THEN n END), count(*))::BIGINT AS n_kept
FROM w GROUP BY stream_id
