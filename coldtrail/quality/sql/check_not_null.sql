SELECT
    split_part(target, '.', 1) AS relation, split_part(target, '.', 2) AS column_name,
    count(cell.relation) - count(value) AS null_rows, count(cell.relation) AS total_rows
FROM declared_checks
LEFT JOIN checked_cells AS cell USING (target)
WHERE check_name = 'not_null'
GROUP BY target
