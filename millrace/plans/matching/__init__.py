"""Jobs that process the recorded business records and their master list."""
