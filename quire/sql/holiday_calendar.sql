-- Four holidays per year over the span of plan-request years plus one.
WITH y AS (SELECT unnest(range(min(year(as_of)), max(year(as_of)) + 2)) AS year FROM plan_requests),
e AS (SELECT year, year % 19 AS a, year // 100 AS b, year % 100 AS c FROM y),
f AS (SELECT *, b // 4 AS d, b % 4 AS e4, (b + 8) // 25 AS f8, c // 4 AS i, c % 4 AS k FROM e),
g AS (SELECT *, (b - f8 + 1) // 3 AS g3 FROM f),
h AS (SELECT *, (19 * a + b - d - g3 + 15) % 30 AS h30 FROM g),
l AS (SELECT *, (32 + 2 * e4 + 2 * i - h30 - k) % 7 AS l7 FROM h),
m AS (SELECT *, (a + 11 * h30 + 22 * l7) // 451 AS m451 FROM l),
easter AS (SELECT year, make_date(year, ((h30 + l7 - 7 * m451 + 114) // 31)::INT,
                                  ((h30 + l7 - 7 * m451 + 114) % 31 + 1)::INT) AS date FROM m)
SELECT year::INTEGER AS year, 'Easter' AS holiday, date, 'starter' AS product FROM easter
UNION ALL
SELECT year::INTEGER, 'Memorial Day',
       (make_date(year::INT, 5, 31) - ((dayofweek(make_date(year::INT, 5, 31)) + 6) % 7)::INT), 'flagship' FROM y
UNION ALL
SELECT year::INTEGER, 'Independence Day', make_date(year::INT, 7, 4), 'flagship' FROM y
UNION ALL
SELECT year::INTEGER, 'Labor Day',
       (make_date(year::INT, 9, 1) + ((8 - dayofweek(make_date(year::INT, 9, 1))) % 7)::INT), 'starter' FROM y
