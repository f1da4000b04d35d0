"""Operational reports for monitoring the service: load, queue and feed metrics, and estimates."""
