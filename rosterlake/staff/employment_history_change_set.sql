-- uses: employment_history_merge
SELECT *, 'insert' AS change_kind, count(*) AS copies
FROM (FROM employment_history_merge EXCEPT ALL FROM employment_history)
GROUP BY ALL
UNION ALL
SELECT *, 'delete', count(*)
FROM (FROM employment_history EXCEPT ALL FROM employment_history_merge)
GROUP BY ALL
