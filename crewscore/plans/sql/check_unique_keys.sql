SELECT 'paramedics' AS table_name, moh_id AS key_value, CAST(count(*) AS BIGINT) AS row_count,
       count(DISTINCT (last_name, first_name, level, station, platoon)) = 1 AS identical
FROM paramedics WHERE moh_id IS NOT NULL GROUP BY moh_id HAVING count(*) > 1
UNION ALL
SELECT 'ambulance_calls', call_id, CAST(count(*) AS BIGINT),
       count(DISTINCT (patient, date_of_call, date_of_birth, problem_code, ctas, station, hospital_type,
                       attending_paramedic_id, paramedic_2_id, paramedic_3_id)) = 1
FROM ambulance_calls WHERE call_id IS NOT NULL GROUP BY call_id HAVING count(*) > 1
