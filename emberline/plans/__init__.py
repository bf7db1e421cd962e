"""Rerunnable batch jobs. Each reads its input, applies the operators and writes the result."""
