"""Trend classifiers: distributed training, scoring and evaluation."""
