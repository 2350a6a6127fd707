SELECT *,
    ((SELECT count(DISTINCT transaction_id) FROM claim_transactions)
        + sum(inserted) OVER (ORDER BY batch_date))::BIGINT AS ledger_rows
FROM (
    SELECT batch_date, count(*) AS received, count(reject_reason) AS rejected,
        count(*) FILTER (reject_reason IS NULL AND added.feed_id IS NULL) AS skipped,
        count(added.feed_id) AS inserted,
        coalesce(sum(added.paid_amount), 0)::DECIMAL(18, 2) AS paid_inserted
    FROM ledger_feed
    JOIN $ledger_feed_ingest USING (feed_id)
    LEFT JOIN $stream_feed_to_ledger added USING (feed_id)
    GROUP BY batch_date
)
