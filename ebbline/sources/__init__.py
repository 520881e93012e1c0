"""Table reads and crash-safe table writes."""
