-- Monthly pay metrics per household scenario (latest save per seq), in exact integer arithmetic:
-- yearly amounts in units of 1/10000, monthly cents rounded half up.
WITH s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY owner_id, seq ORDER BY created_at DESC, name) AS r
                 FROM pay_scenarios) WHERE r = 1),
y AS (
  SELECT owner_id, seq, name, pay_periods_b,
         ((salary_a + extra_a) * 10000)::HUGEINT + ((coalesce(salary_b, 0) + extra_b) * 10000)::HUGEINT AS t,
         (1000000 * pay_periods_b)::HUGEINT AS ins
  FROM s),
v AS (
  SELECT owner_id, seq, name, pay_periods_b, t, t // 4 AS taxes, ins, t // 20 AS ret, t // 10 AS giving,
         t - t // 4 - ins - t // 20 AS net FROM y)
SELECT owner_id, seq, name,
       (t / 10000)::DECIMAL(18, 2) AS yearly_gross,
       ((t + 600) // 1200)::DECIMAL(18, 0) / 100 AS gross,
       ((taxes + 600) // 1200)::DECIMAL(18, 0) / 100 AS taxes,
       ((ins + 600) // 1200)::DECIMAL(18, 0) / 100 AS insurance,
       ((ret + 600) // 1200)::DECIMAL(18, 0) / 100 AS retirement,
       (CASE WHEN net >= 0 THEN (net + 600) // 1200 ELSE -((-net + 600) // 1200) END)::DECIMAL(18, 0) / 100 AS net,
       ((giving + 600) // 1200)::DECIMAL(18, 0) / 100 AS giving,
       50.00::DECIMAL(18, 2) AS gifts,
       (CASE WHEN net - giving - 6000000 >= 0 THEN (net - giving - 6000000 + 600) // 1200
             ELSE -((-(net - giving - 6000000) + 600) // 1200) END)::DECIMAL(18, 0) / 100 AS remainder,
       24 AS pay_periods_a, pay_periods_b
FROM v
