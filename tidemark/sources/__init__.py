"""Readers of stored tables, the tick feed, vendor replies and synthetic bars."""
