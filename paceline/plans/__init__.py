"""End-to-end jobs that tie sources, operators and the store together."""
