"""Readers of the raw CRM exports."""
