"""Inputs: catalog tables and SQL extracts, staged part listings, delivered file listings."""
