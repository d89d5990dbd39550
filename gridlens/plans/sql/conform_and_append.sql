-- Job CPU figures with the CPU time cast to a double.
SELECT pandaid, computingsite, inputfilebytes, TRY_CAST(cpuconsumptiontime AS DOUBLE) AS cpuconsumptiontime,
  modificationtime
FROM jobs
