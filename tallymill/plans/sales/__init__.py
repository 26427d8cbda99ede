"""Loading, updates and reporting for a sales star schema of order lines, customers and products."""
