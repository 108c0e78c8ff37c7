SELECT last_name, first_name, list_sort(list(moh_id)) AS moh_ids, CAST(count(*) AS BIGINT) AS staff_count FROM paramedics GROUP BY last_name, first_name HAVING count(*) >= 2
