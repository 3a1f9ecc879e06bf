{grid_readings}
SELECT d.lclid, d.ts, d.kwh, h.stdortou, h.acorn FROM dedup d LEFT JOIN households h ON d.lclid = h.lclid
