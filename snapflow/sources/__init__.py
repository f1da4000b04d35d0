"""I/O layer: schema definitions, input tables, snapshot files and the output store."""
