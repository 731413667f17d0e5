"""Basic ETL operations, each run in isolation against the warehouse tables."""
