"""Operators that prepare training text: filtering, near-copy search, mixing, formatting and tokens."""
