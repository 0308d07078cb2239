"""Readers for stored tables and landed API responses, and the store writer."""
