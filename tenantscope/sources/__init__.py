"""Readers for the governance tables and landed scan files, with declared schemas."""
