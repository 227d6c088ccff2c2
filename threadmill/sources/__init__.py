"""Readers for mirrors, archives, staged XML files and typed tables."""
