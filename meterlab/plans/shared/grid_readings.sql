WITH parsed AS (
  SELECT lclid, tstp, energy_kwh_hh, block, received_at,
    CASE WHEN regexp_full_match(tstp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d(\.\d{1,7})?')
      THEN try_strptime(substr(tstp, 1, 19), '%Y-%m-%d %H:%M:%S')
           + to_microseconds(CAST(rpad(substr(regexp_extract(tstp, '\.(\d+)$', 1), 1, 6), 6, '0') AS BIGINT))
    END AS ts,
    coalesce(regexp_full_match(trim(energy_kwh_hh), '[+-]?(\d+\.?\d*|\.\d+)'), false) AS is_num,
    trim(energy_kwh_hh) AS etext
  FROM meter_readings
),
typed AS (
  SELECT *,
    CASE WHEN is_num THEN CAST(etext AS DOUBLE) END AS kwh_frac,
    CASE WHEN is_num THEN (CASE WHEN starts_with(etext, '-') THEN -1 ELSE 1 END)
      * coalesce(TRY_CAST(nullif(regexp_extract(etext, '^[+-]?(\d*)', 1), '') AS INTEGER), 0) END AS kwh_int
  FROM parsed
),
ranked AS (
  SELECT lclid, ts, kwh_frac AS kwh, received_at, etext,
    row_number() OVER (PARTITION BY lclid, ts ORDER BY received_at DESC, etext DESC NULLS LAST) AS rn
  FROM typed WHERE ts IS NOT NULL
),
dedup AS (SELECT lclid, ts, kwh, received_at, etext FROM ranked WHERE rn = 1),
grid AS (SELECT * FROM dedup WHERE epoch_us(ts) % 1800000000 = 0 AND kwh IS NOT NULL),
grid_any AS (SELECT * FROM dedup WHERE epoch_us(ts) % 1800000000 = 0)
