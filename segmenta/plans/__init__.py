"""End-to-end jobs over a folder of input tables, each a function of (session, folder)."""
