"""Jobs that parse academic calendars and identify non-teaching days."""
