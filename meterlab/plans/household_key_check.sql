SELECT lclid, count(*) AS n_rows FROM households GROUP BY lclid HAVING count(*) > 1
