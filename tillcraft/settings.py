"""Business constants and default job parameters."""

from datetime import date

# Job logic never depends on the wall clock, so reruns are deterministic.
BUSINESS_DATE = date(2026, 1, 5)
REPORT_YEAR = BUSINESS_DATE.year - 1
BUSINESS_ZONE = "Europe/Prague"

CHANNELS = ("store", "web", "marketplace")
SHIPPED_CHANNELS = ("web", "marketplace")

LATE_DELIVERY_REASON = 3

# Placeholder shown in reports for a missing or unknown dimension member.
NULL_MEMBER_LABEL = "(null)"
