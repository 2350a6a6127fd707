SELECT table_name, count(id) AS row_count, sum(amount)::DECIMAL(18, 2) AS money_total,
    min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM unnest(['policies', 'premiums', 'claims', 'claim_transactions', 'claims_truth']) t(table_name)
LEFT JOIN $book_rows USING (table_name)
GROUP BY table_name
