SELECT table_name, id AS record_id, count(*) AS row_count,
    count(DISTINCT created_at) AS version_count
FROM $book_rows
GROUP BY ALL
HAVING count(*) > 1
