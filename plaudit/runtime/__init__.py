"""Sessions, settings, shared storage and concurrent jobs."""
