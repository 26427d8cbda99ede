"""Grocery inventory validation, cleaning, and analysis of prices, discounts and stock."""
