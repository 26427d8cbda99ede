"""Cleaning and aggregation of company layoff reports."""
