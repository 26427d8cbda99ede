"""Cleaning, dashboard and pivot tables for retail order lines."""
