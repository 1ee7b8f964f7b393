SELECT table_name, count(row) AS total_rows,
       count(row) - count(DISTINCT row) AS duplicate_rows,
       count(*) FILTER (list_contains(json_type(row, '$.*'), 'NULL')) AS rows_with_nulls,
       count(DISTINCT row) AS conforming_rows,
       if(total_rows = 0, 0, 100 * conforming_rows / total_rows) AS conforming_pct
FROM source_row_counts LEFT JOIN silver_rows_as_json USING (table_name)
GROUP BY table_name
