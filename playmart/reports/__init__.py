"""Reports on plays, listeners and sessions."""
