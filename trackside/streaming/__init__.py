"""Structured Streaming jobs. Each takes source, target and progress locations and resumes on restart."""
