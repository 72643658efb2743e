"""Readers: feed tables, run requests, landing listings and landing files."""
