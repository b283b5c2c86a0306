"""Structured Streaming versions of the models: the feeds are read as file
streams with declared schemas, and progress lives in a checkpoint folder so a
restarted query resumes where it stopped."""
