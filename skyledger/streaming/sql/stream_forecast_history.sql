FROM {history_backfill}
