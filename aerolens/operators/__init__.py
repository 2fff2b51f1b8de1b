"""DataFrame-to-DataFrame steps. Each works on batch and streaming input."""
