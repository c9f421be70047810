"""Sources and sinks: landed files, the history table, the vector collection, JSON Lines."""
