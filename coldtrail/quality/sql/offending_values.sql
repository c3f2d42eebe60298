SELECT relation, check_name, column_name, value, count(*) AS occurrences
FROM checked_cells AS cell
JOIN declared_checks USING (target)
WHERE (value IS NULL) = (check_name = 'not_null')
    AND list_contains(accepted, value) IS NOT TRUE
    AND NOT EXISTS (SELECT 1 FROM checked_cells AS other WHERE other.target = parent AND other.value = cell.value)
GROUP BY ALL
HAVING check_name <> 'unique' OR count(*) > 1
