"""Jobs that process the recorded CSV landing folders and their flow configuration."""
