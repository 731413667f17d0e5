"""Graph analytics on songs and artists: transitions, clustering and centrality."""
