-- Hourly running slots per queue: summed sample values over the sampling instants of the hour.
WITH s AS (
  SELECT date_trunc('hour', "timestamp") AS hour, computingsite,
    count(DISTINCT "timestamp") AS samples,
    sum(coalesce(wavg_actualcorecount, 0.0)) AS slots
  FROM slot_samples WHERE computingsite IS NOT NULL
  GROUP BY 1, 2
)
SELECT hour, computingsite, samples,
  round(slots::DECIMAL(38, 12), 2)::DOUBLE AS slots,
  round((slots / samples)::DECIMAL(38, 12), 2)::DOUBLE AS mean_slots
FROM s
