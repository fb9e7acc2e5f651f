"""Table readers, the current-page scan, and the sinks jobs write to."""
