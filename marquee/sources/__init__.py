"""Reading and writing tables: bronze scans, CSV landing and silver publishing."""
