"""Models trained on the documents, each evaluated on held-out rows."""
