"""Jobs that process recorded REST API requests and responses."""
