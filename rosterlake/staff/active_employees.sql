-- Everyone with an ACTIVE history row.
SELECT DISTINCT emp_id FROM employment_history WHERE status = 'ACTIVE' AND emp_id IS NOT NULL
