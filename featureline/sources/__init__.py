"""Readers and writers for raw exports, versioned tables, online tables and the prediction log."""
