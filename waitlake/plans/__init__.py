"""End-to-end batch jobs: each reads its input, updates the lake and reports the result."""
