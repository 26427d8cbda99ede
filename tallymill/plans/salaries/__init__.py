"""Job posting analytics: salaries by role and skill, and skill demand by role."""
