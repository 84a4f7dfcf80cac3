"""Readers for the input tables and for uploaded workbooks and PDF calendars."""
