"""Column expressions: keys, time handling and JSON line parsing."""
