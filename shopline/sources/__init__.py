"""Landing-file sources: CSV and JSON Lines loaders, landing inventory and incremental loads."""
