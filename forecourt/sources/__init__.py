"""Input table readers and job output storage."""
