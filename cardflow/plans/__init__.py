"""End-to-end jobs over a folder of input tables, one function per job."""
