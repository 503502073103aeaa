"""The reports, one module per subject."""
