"""Stream sinks, triggers and load jobs."""
