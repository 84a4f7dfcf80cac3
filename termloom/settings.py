"""Booking list constants and the settings for a timetable run."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

# Maps each booking list heading to its column in the bookings table.
HEADING_COLUMNS = {
    "Subject": "subject",
    "Start": "start_time",
    "End": "end_time",
    "Task": "task",
    "Date": "class_date",
    "Weekday": "week_day",
    "Module": "module_code",
    "Gp": "gp",
    "Venue": "venue",
    "Staff": "staff",
    "Students": "students",
}
REQUIRED_HEADINGS = tuple(
    heading for heading in HEADING_COLUMNS if heading != "Students"
)

# Map column in raw bookings that holds any extra headings and their values as strings.
EXTRA_COLUMNS_FIELD = "further"

# In a label format, a heading in square brackets is replaced with the booking's value for that heading.
PLACEHOLDER_PATTERN = re.compile(r"\[([^][]+)\]")

# Headings allowed as timetable targets in per-school settings. Run-level settings can target any column.
TARGET_HEADINGS = ("Staff", "Venue", "Gp", "Module", "Subject", "Task")

# Headings for resources that can be booked for only one class at a time.
EXCLUSIVE_HEADINGS = ("Staff", "Venue", "Gp")

# Sentinel values for "no teacher yet" and "no room needed".
UNASSIGNED_STAFF = "TBA"
NO_ROOM = "Online"
PLACEHOLDER_NAMES = (UNASSIGNED_STAFF, NO_ROOM)

# Label formats for booked cells in the two standard timetables.
LABEL_FORMATS = {
    "Staff": "[Start]-[End]\n[Venue]\n[Module]\n[Task]\n[Gp]\n[Subject]",
    "Venue": "[Start]-[End]\n[Module]\n[Task]\n[Gp]\n[Staff]\n[Subject]",
}

# Fixed markers and headers used in timetable sheets.
CLOSED_MARK = "PH"
LEAVE_MARK = "L"
CALENDAR_HEADERS = ("Date", "Session", "Week", "Day")
HOURS_STATISTIC = "Hours"
STUDENTS_STATISTIC = "Student Number"

SESSIONS = ("AM", "PM")
DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
SLOTS_PER_WEEK = len(SESSIONS) * len(DAY_NAMES)


@dataclass(frozen=True)
class Settings:
    """Run-level settings applied to every school.

    Attributes:
        first_day: The calendar start date, from which teaching weeks are numbered.
        calendar_end: The calendar end date (exclusive). None means 1 December of the following year.
        cutoff: The last day shown in the timetable. None shows the whole calendar.
        weekends: The days of the week that are always closed.
        pages: The zero-based pages of a calendar document to read, in order. None reads them all.
        targets: The timetables to build, as a mapping from heading to cell label format.
        count_students: Whether to include class sizes for venues. If False, every size is 0.
        close_on_suspensions: Whether days with suspended classes are treated as general holidays.
        required_headings: The headings an uploaded workbook must have, in addition to the target headings.
        size_heading: The heading of the class size column in an uploaded workbook.
        hours_title, students_title: The header text for the statistic columns.
    """

    first_day: date = date(2023, 9, 1)
    calendar_end: date | None = None
    cutoff: date | None = date(2024, 2, 1)
    weekends: tuple[str, ...] = ("Sun",)
    pages: tuple[int, ...] | None = (2, 3)
    targets: Mapping[str, str] = field(default_factory=LABEL_FORMATS.copy)
    count_students: bool = True
    close_on_suspensions: bool = False
    required_headings: tuple[str, ...] = REQUIRED_HEADINGS
    size_heading: str = "Students"
    hours_title: str = HOURS_STATISTIC
    students_title: str = STUDENTS_STATISTIC

    def __post_init__(self) -> None:
        errors = [
            f"unknown weekend day {day!r}"
            for day in self.weekends
            if day not in DAY_NAMES
        ]
        if not self.targets or not all(self.targets):
            errors.append("no target, or one without a heading")
        if self.last_calendar_day < self.first_day:
            errors.append("the calendar ends before it starts")
        if errors:
            raise ValueError("Unusable settings: " + "; ".join(errors))

    @property
    def last_calendar_day(self) -> date:
        return (self.calendar_end or date(self.first_day.year + 1, 12, 1)) - timedelta(
            days=1
        )

    @property
    def last_shown_day(self) -> date:
        return min(self.cutoff or date.max, self.last_calendar_day)

    @property
    def n_slots(self) -> int:
        """The number of half-day slots shown in the timetable."""
        return len(SESSIONS) * max((self.last_shown_day - self.first_day).days + 1, 0)

    @property
    def n_weeks(self) -> int:
        """The number of teaching weeks shown in the timetable, including any partial final week."""
        return -(-self.n_slots // SLOTS_PER_WEEK)

    @property
    def further_headings(self) -> list[str]:
        """The non-standard headings referenced as a target or a placeholder."""
        placeholders = (
            name
            for label_format in self.targets.values()
            for name in PLACEHOLDER_PATTERN.findall(label_format or "")
        )
        referenced_headings = [*self.targets, *placeholders]
        return [
            heading
            for heading in dict.fromkeys(referenced_headings)
            if heading not in HEADING_COLUMNS
        ]

    def working_slots(self) -> list[int]:
        """Return the indices of the shown slots that do not fall on a weekend."""
        weekdays = (
            (self.first_day.weekday() + slot // len(SESSIONS)) % 7
            for slot in range(self.n_slots)
        )
        return [
            slot
            for slot, weekday in enumerate(weekdays)
            if DAY_NAMES[weekday] not in self.weekends
        ]

    def only(self, target: str) -> "Settings":
        """Return a copy of these settings restricted to one target, either Staff or Venue."""
        return replace(
            self, targets={target: self.targets.get(target, LABEL_FORMATS[target])}
        )


DEFAULT_SETTINGS = Settings()
