"""DataFrame-to-DataFrame operators over the clean library tables."""
