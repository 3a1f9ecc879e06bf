WITH m AS (SELECT lclid, count(*) AS n FROM meter_readings GROUP BY lclid)
SELECT h.acorn, count(*) AS n_households, count(m.n) AS n_reporting, CAST(coalesce(sum(m.n), 0) AS BIGINT) AS n_readings FROM households h LEFT JOIN m ON h.lclid = m.lclid GROUP BY h.acorn
