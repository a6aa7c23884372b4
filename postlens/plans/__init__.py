"""End-to-end jobs: daily refresh, hourly scoring, full backfill, train-and-name and the enriched export."""
