"""Match plays to the catalog, and diagnose or resolve unmatched and ambiguous plays."""
