-- Running slots per activity over all samples; first 500 activities in descending name order.
SELECT adcactivity, sum(coalesce(wavg_actualcorecount, 0.0)) AS slots
FROM slot_samples
WHERE adcactivity IS NOT NULL AND computingsite IS NOT NULL
GROUP BY adcactivity
ORDER BY adcactivity DESC
LIMIT 500
