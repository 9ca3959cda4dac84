"""Jobs that ingest, relay, compact and summarize the prediction log."""
