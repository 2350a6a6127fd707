SELECT table_name, folder_year, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
    count(*) AS rows_with_lineage, source_columns + 2 AS column_count
FROM $book_rows
GROUP BY ALL
