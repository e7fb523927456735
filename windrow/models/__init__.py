"""Lightweight session and traffic models, trained and scored on Spark."""
