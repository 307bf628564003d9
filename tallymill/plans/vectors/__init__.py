"""Distance queries over labelled embeddings."""
