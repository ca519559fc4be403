"""Report plans: each function reads a warehouse snapshot and composes operators into one report."""
