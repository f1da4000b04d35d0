"""Models trained on the attempt log to choose timeouts and identify retries that are unlikely to succeed."""
