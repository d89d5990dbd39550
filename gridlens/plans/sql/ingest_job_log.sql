-- Valid job log rows with normalized status, without exact repeats, with their UTC day.
SELECT DISTINCT pandaid, modificationtime, lower(trim(jobstatus)) AS jobstatus, computingsite, prodsourcelabel,
  CAST(modificationtime AS DATE) AS day
FROM job_status_log
WHERE pandaid IS NOT NULL AND modificationtime IS NOT NULL AND jobstatus IS NOT NULL
  AND lower(trim(jobstatus)) IN ('pending','defined','waiting','throttled','assigned','activated','sent',
    'starting','running','holding','merging','transferring','finished','failed','closed','cancelled')
