"""DataFrame-to-DataFrame jobs of the screening domain."""
