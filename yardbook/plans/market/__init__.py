"""Queries about prices across the market and over time."""
