"""Structured Streaming jobs: registry sync over arriving listings, and page
extraction over arriving fetches, each restartable from its checkpoint folder."""
