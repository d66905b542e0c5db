"""Indicators, signals and market statistics computed from clean bars."""
