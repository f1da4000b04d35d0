SELECT * EXCLUDE (is_early) FROM timed_copies WHERE NOT is_early
