"""End-to-end jobs over a folder of trip tables, one function per job."""
