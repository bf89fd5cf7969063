"""Readers and writers for page folders, the raw zone, versioned tables and serving targets."""
