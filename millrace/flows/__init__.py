"""Configuration-driven CSV flows: onboard specs, then run their bronze and silver layers."""
