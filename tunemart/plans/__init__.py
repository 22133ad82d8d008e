"""Load plans for staging, dimensions, the play fact table, daily runs, backfills and maintenance."""
