WITH counts AS (
    SELECT ctas, station, count(*) AS call_count FROM ambulance_calls GROUP BY ctas, station
)
SELECT ctas, station, CAST(call_count AS BIGINT) AS call_count, round_even(CAST(call_count AS DOUBLE) / sum(call_count) OVER (PARTITION BY ctas) * 100, 1) AS percentage FROM counts
