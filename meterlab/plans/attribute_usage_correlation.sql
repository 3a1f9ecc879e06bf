{grid_readings},
usage AS (SELECT h.acorn, avg(g.kwh) AS kwh FROM grid g JOIN households h ON g.lclid = h.lclid GROUP BY h.acorn),
details AS (SELECT row_number() OVER () AS id, * FROM acorn_details),
long AS (
  SELECT id, index, kwh
  FROM (UNPIVOT details ON COLUMNS('acorn_.') INTO NAME segment VALUE index) p
  JOIN usage ON acorn = 'ACORN-' || upper(right(segment, 1)) WHERE kwh IS NOT NULL
),
fits AS (
  SELECT id, count(*) AS n, CASE WHEN count(DISTINCT index) > 1 AND count(DISTINCT kwh) > 1 THEN corr(index, kwh) END AS corr
  FROM long GROUP BY id
)
SELECT main_categories, categories, reference, coalesce(n, 0) AS n_segments, corr FROM details LEFT JOIN fits USING (id)
