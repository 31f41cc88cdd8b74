"""Queries based on sketches, samples and models."""
