"""File I/O. Paths are Hadoop URIs, so any Hadoop-compatible file system is supported."""
