SELECT table_name, folder_year, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM $book_rows
GROUP BY ALL
