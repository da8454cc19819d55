-- Each snapshot that has a reference, with the date of the one before.
-- uses: read_registry_snapshots
SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
FROM read_registry_snapshots
GROUP BY snapshot_date
