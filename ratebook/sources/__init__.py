"""I/O for directories, documents, downloads and tables."""
