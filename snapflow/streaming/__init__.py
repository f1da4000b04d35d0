"""Structured Streaming jobs. Each resumes from its checkpoint in the store without losing or duplicating output."""
