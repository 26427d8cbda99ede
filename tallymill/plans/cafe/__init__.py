"""Point-of-sale analytics for a coffee shop chain: dashboard, staffing table and demand forecast."""
