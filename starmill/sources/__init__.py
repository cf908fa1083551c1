"""Data sources: input tables, landed gzip files and the JSON lines they contain."""
