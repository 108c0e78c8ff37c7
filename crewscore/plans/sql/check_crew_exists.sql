WITH seats AS (
    SELECT call_id, 1 AS seat, attending_paramedic_id AS medic_id FROM ambulance_calls WHERE attending_paramedic_id IS NOT NULL
    UNION ALL
    SELECT call_id, 2, paramedic_2_id FROM ambulance_calls WHERE paramedic_2_id IS NOT NULL
    UNION ALL
    SELECT call_id, 3, paramedic_3_id FROM ambulance_calls WHERE paramedic_3_id IS NOT NULL
)
SELECT DISTINCT call_id, seat, medic_id FROM seats WHERE medic_id NOT IN (SELECT moh_id FROM paramedics)
