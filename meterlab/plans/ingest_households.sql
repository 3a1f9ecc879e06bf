WITH d AS (SELECT lclid FROM households GROUP BY lclid HAVING count(*) = 1)
SELECT h.* FROM households h JOIN d ON h.lclid = d.lclid
