"""Job orchestration: the daily batch run in dependency order, and the streaming jobs."""
