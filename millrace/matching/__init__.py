"""Entity resolution: documents, embedders, candidate search, verifiers and their evaluation."""
