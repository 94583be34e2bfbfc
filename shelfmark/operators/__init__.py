"""DataFrame-to-DataFrame operators over the library tables."""
