"""Structured Streaming jobs over the raw shipment feed."""
