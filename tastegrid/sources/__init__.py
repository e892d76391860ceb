"""Input readers, output writers and versioned model storage."""
