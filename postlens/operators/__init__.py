"""DataFrame operators: typed posts, ranking, tags, audits, serving loads, dashboard and feed tables, ingest."""
