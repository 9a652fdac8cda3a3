"""Sources: message topics, file folders, keyed tables and the rate stream."""
