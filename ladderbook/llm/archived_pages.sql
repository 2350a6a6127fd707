WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
)
SELECT *,
    if(payload_bytes >= 100 AND row_number() OVER copies > 1, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', first_value(page_id) OVER copies, NULL) AS refers_to
FROM payloads
WINDOW copies AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST)
