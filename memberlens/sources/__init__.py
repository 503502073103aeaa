"""Table scans, extract readers and page imports."""
