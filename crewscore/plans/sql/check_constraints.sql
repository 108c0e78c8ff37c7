SELECT 'paramedics' AS table_name, moh_id AS key_value,
       list_sort(list_filter([
           CASE WHEN moh_id IS NULL THEN 'missing:moh_id' END,
           CASE WHEN last_name IS NULL THEN 'missing:last_name' END,
           CASE WHEN first_name IS NULL THEN 'missing:first_name' END,
           CASE WHEN level IS NULL THEN 'missing:level' END,
           CASE WHEN length(rtrim(last_name, ' ')) > 50 THEN 'too_long:last_name' END,
           CASE WHEN length(rtrim(first_name, ' ')) > 50 THEN 'too_long:first_name' END,
           CASE WHEN length(rtrim(level, ' ')) > 20 THEN 'too_long:level' END
       ], lambda x: x IS NOT NULL)) AS errors
FROM paramedics
WHERE moh_id IS NULL OR last_name IS NULL OR first_name IS NULL OR level IS NULL
   OR length(rtrim(last_name, ' ')) > 50 OR length(rtrim(first_name, ' ')) > 50
   OR length(rtrim(level, ' ')) > 20
UNION ALL
SELECT 'ambulance_calls', call_id,
       list_sort(list_filter([
           CASE WHEN call_id IS NULL THEN 'missing:call_id' END,
           CASE WHEN date_of_call IS NULL THEN 'missing:date_of_call' END,
           CASE WHEN problem_code IS NULL THEN 'missing:problem_code' END,
           CASE WHEN ctas IS NULL THEN 'missing:ctas' END,
           CASE WHEN attending_paramedic_id IS NULL THEN 'missing:attending_paramedic_id' END,
           CASE WHEN length(rtrim(patient, ' ')) > 80 THEN 'too_long:patient' END,
           CASE WHEN length(rtrim(hospital_type, ' ')) > 16 THEN 'too_long:hospital_type' END
       ], lambda x: x IS NOT NULL))
FROM ambulance_calls
WHERE call_id IS NULL OR date_of_call IS NULL OR problem_code IS NULL OR ctas IS NULL
   OR attending_paramedic_id IS NULL OR length(rtrim(patient, ' ')) > 80
   OR length(rtrim(hospital_type, ' ')) > 16
