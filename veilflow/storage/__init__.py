"""Folder layouts for scratch, versioned and partitioned tables on shared storage."""
