WITH seats AS (
    SELECT call_id, 1 AS seat, attending_paramedic_id AS medic_id FROM ambulance_calls WHERE attending_paramedic_id IS NOT NULL
    UNION ALL
    SELECT call_id, 2, paramedic_2_id FROM ambulance_calls WHERE paramedic_2_id IS NOT NULL
    UNION ALL
    SELECT call_id, 3, paramedic_3_id FROM ambulance_calls WHERE paramedic_3_id IS NOT NULL
)
SELECT s.moh_id, CAST(count(DISTINCT seats.call_id) AS BIGINT) AS call_count FROM paramedics s JOIN seats ON seats.medic_id = s.moh_id GROUP BY s.moh_id
