"""Frequency-based models whose predictions are deterministic regardless of row order."""
