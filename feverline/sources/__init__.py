"""Data I/O: declared schemas, landing files, stored tables and exports."""
