{grid_readings},
loads AS (SELECT ts, sum(kwh) AS load_kwh, count(*) AS n_meters FROM grid GROUP BY ts),
peaks AS (
  SELECT *, row_number() OVER (PARTITION BY year(ts), month(ts) ORDER BY round(load_kwh, 9) DESC, ts) AS place FROM loads
),
own AS (
  SELECT y, m, sum(most) AS own_peaks_kwh
  FROM (SELECT year(ts) AS y, month(ts) AS m, lclid, max(kwh) AS most FROM grid GROUP BY ALL) GROUP BY y, m
)
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, ts AS peak_ts, load_kwh, n_meters, own_peaks_kwh,
  CASE WHEN own_peaks_kwh > 0 THEN load_kwh / own_peaks_kwh END AS coincidence
FROM peaks JOIN own ON year(ts) = y AND month(ts) = m WHERE place = 1
