"""Data sources: raw JSON files, their conversion to typed rows, and warehouse snapshots."""
