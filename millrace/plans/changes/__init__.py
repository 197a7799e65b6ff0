"""Jobs that process the recorded change feed, delivered as files and through a message broker."""
