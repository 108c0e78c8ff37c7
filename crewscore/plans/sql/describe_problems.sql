WITH latest AS (
    SELECT problem_code, code_group, description
    FROM problem_codes
    QUALIFY row_number() OVER (PARTITION BY problem_code ORDER BY code_seq DESC) = 1
)
SELECT c.call_id, c.date_of_call, c.problem_code, l.code_group, l.description
FROM ambulance_calls c LEFT JOIN latest l ON c.problem_code = l.problem_code
