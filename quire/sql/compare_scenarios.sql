-- Monthly scenario metrics as rows, with each scenario's difference from the household's first one.
-- Yearly amounts are exact integers in units of 1/10000; monthly cents round half up.
WITH s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY owner_id, seq ORDER BY created_at DESC, name) AS r
                 FROM pay_scenarios) WHERE r = 1),
y AS (
  SELECT owner_id, seq, name,
         ((salary_a + extra_a) * 10000)::HUGEINT AS ta,
         ((coalesce(salary_b, 0) + extra_b) * 10000)::HUGEINT AS tb,
         pay_periods_b::HUGEINT AS pp FROM s),
v AS (
  SELECT owner_id, seq, name,
         ta + tb AS gross,
         (ta + tb) // 4 AS taxes,
         1000000 * pp AS insurance,
         (ta + tb) // 20 AS retirement,
         (ta + tb) - (ta + tb) // 4 - 1000000 * pp - (ta + tb) // 20 AS net,
         (ta + tb) // 10 AS giving,
         6000000::HUGEINT AS gifts,
         (ta + tb) - (ta + tb) // 4 - 1000000 * pp - (ta + tb) // 20 - (ta + tb) // 10 - 6000000 AS remainder
  FROM y),
u AS (SELECT owner_id, seq, name, metric, y4 FROM v
      UNPIVOT INCLUDE NULLS (y4 FOR metric IN (gross, taxes, insurance, retirement, net, giving, gifts,
                                               remainder))),
c AS (SELECT owner_id, seq, name, metric,
             (CASE WHEN y4 >= 0 THEN (y4 + 600) // 1200 ELSE -((-y4 + 600) // 1200) END)::DECIMAL(18, 0)
               / 100 AS value
      FROM u),
b AS (SELECT *, first_value(value) OVER (PARTITION BY owner_id, metric ORDER BY seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS baseline,
             count(*) OVER (PARTITION BY owner_id, metric) AS n FROM c)
SELECT owner_id, seq, name, metric, value::DECIMAL(18, 2) AS value, baseline::DECIMAL(18, 2) AS baseline,
       CASE WHEN n > 1 THEN (value - baseline)::DECIMAL(18, 2) END AS difference
FROM b
