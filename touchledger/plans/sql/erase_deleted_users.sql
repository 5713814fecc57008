-- The size and control total of each table with and without the deleted users.
SELECT relation_name, whole.row_count AS rows_before, rest.row_count AS rows_after,
    whole.control_total AS total_before, rest.control_total AS total_after
FROM warehouse_figures AS whole JOIN remaining_warehouse_figures AS rest USING (relation_name)
