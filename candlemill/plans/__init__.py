"""End-to-end batch jobs: each reads its inputs, applies operators and writes to a warehouse."""
