"""Batch and streaming bot detection for ad click traffic on Apache Spark."""

from clicksieve.settings import RateLimit, Thresholds, Windowing

__all__ = ["RateLimit", "Thresholds", "Windowing"]
