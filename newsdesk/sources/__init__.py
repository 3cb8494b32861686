"""Readers of the stored tables, the saved feed responses and the message log."""
