"""Reusable DataFrame operators: latest-per-key, existence flags, ordering and more."""
