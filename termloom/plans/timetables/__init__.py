"""Jobs that build, update and export timetables."""
