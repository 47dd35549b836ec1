"""DataFrame-to-DataFrame operators over tweet and text tables."""
