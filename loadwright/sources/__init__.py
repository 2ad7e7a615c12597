"""Readers for the warehouse's tables and for raw JSON exports."""
