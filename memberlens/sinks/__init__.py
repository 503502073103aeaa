"""Writing and publishing reports."""
