SELECT c.call_id, 1 AS seat, c.attending_paramedic_id AS medic_id, s.last_name, s.first_name, CAST(c.date_of_call AS DATE) AS call_date
FROM ambulance_calls c JOIN paramedics s ON c.attending_paramedic_id = s.moh_id
UNION ALL
SELECT c.call_id, 2, c.paramedic_2_id, s.last_name, s.first_name, CAST(c.date_of_call AS DATE)
FROM ambulance_calls c JOIN paramedics s ON c.paramedic_2_id = s.moh_id
UNION ALL
SELECT c.call_id, 3, c.paramedic_3_id, s.last_name, s.first_name, CAST(c.date_of_call AS DATE)
FROM ambulance_calls c JOIN paramedics s ON c.paramedic_3_id = s.moh_id
