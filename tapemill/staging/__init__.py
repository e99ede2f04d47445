"""Parse bronze JSON documents into typed rows with shuffle-free, streaming-compatible transforms."""
