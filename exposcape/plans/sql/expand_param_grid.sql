-- Cross product of the parameter lists, numbered with bags varying fastest.
WITH g AS (
    SELECT parameter, value,
           row_number() OVER (PARTITION BY parameter ORDER BY ordinal) - 1 AS i,
           count(*) OVER (PARTITION BY parameter) AS n
    FROM (SELECT DISTINCT parameter, ordinal, value FROM grid_values) t
),
f AS (SELECT * FROM g WHERE parameter = 'folds'), k AS (SELECT * FROM g WHERE parameter = 'neighbors'),
p AS (SELECT * FROM g WHERE parameter = 'power'), t AS (SELECT * FROM g WHERE parameter = 'time_scale'),
a AS (SELECT * FROM g WHERE parameter = 'alpha'), b AS (SELECT * FROM g WHERE parameter = 'bags')
SELECT CAST(((((f.i * k.n + k.i) * p.n + p.i) * t.n + t.i) * a.n + a.i) * b.n + b.i AS INTEGER) AS config_id,
       CAST(f.value AS INTEGER) AS folds, CAST(k.value AS INTEGER) AS neighbors, p.value AS power,
       t.value AS time_scale, a.value AS alpha, CAST(b.value AS INTEGER) AS bags
FROM f, k, p, t, a, b
