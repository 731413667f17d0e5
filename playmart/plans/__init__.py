"""Jobs that populate and maintain the warehouse: loads, merges, backfills and derived tables."""
