"""Column expressions shared by the reports: money, dates, names, JSON and passwords."""
