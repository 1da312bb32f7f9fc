-- What bronze holds, apart from the time of ingestion.
SELECT *
FROM energy_observations
WHERE batch_id IN (SELECT batch_id FROM ${batch_quality_report} WHERE accepted)
