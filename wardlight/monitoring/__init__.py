"""Monitoring for deployed models: drift detection, feature attribution and pilot evaluation."""
