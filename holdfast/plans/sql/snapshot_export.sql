-- Row count of the February 2026 snapshot month.
SELECT DATE '2026-02-01' AS snapshot_date, CAST(count(*) AS BIGINT) AS rows_written FROM subscriber_month WHERE dt = DATE '2026-02-01'
