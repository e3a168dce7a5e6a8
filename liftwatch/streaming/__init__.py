"""Structured Streaming versions of the monitoring and maintenance jobs; each resumes from its checkpoint on restart."""
