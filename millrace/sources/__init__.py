"""Readers for message files, brokers, CSV folders, REST APIs and recorded data from these sources."""
