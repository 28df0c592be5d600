"""Mortgage rates joined to sales."""
