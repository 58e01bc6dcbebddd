"""Detect and measure traffic surges around scheduled matches in sampled network flows."""

__version__ = "0.1.0"
