"""Audit jobs that report a timetable's input data quality issues, hidden bookings and changes."""
