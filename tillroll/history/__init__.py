"""Tables that track changes over time: current rows, versions, merges and backfills."""
