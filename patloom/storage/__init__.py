"""Storage layer: clean CSV directories, the warehouse, versioned tables and scratch storage."""
