"""Readers for the shop's tables and delivered files, and writers for forecasts."""
