"""Top-k dot product search that avoids materializing a row for every pair of vectors."""
