-- uses: utc_messages
WITH struck_out AS (
    SELECT sender FROM utc_messages
    WHERE flag AND sent_day >= '2024-08-31'
    GROUP BY sender
    HAVING count(*) >= 10
    UNION
    SELECT sender FROM strike_state WHERE num_of_strikes >= 10
)
SELECT emp_id, designation, start_date,
       if(sender IS NULL, h.end_date, DATE '2024-10-01') AS end_date, salary,
       if(sender IS NULL, h.status, 'INACTIVE') AS status
FROM employment_history h
LEFT JOIN struck_out ON emp_id = sender AND h.status = 'ACTIVE' AND h.end_date IS NULL
