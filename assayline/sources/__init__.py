"""I/O for the message topic, tables and their underlying files."""
