"""Operators that prepare training text: filters, de-duplication, mixing, sharding, tokens and archives."""
