"""Graph analysis of the full service hierarchy and portfolio links, beyond what staging covers."""
