"""Business settings shared by all jobs: accounts, segments, slots and the default report day."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone


@dataclass(frozen=True)
class Account:
    """A CRM account. Lead, party, user and field IDs are scoped to their account."""

    source: str
    exported_funnels: tuple[int, ...]
    label: str
    label_in_combined_table: bool


ACCOUNTS = (
    Account("msc", exported_funnels=(101,), label="МСК", label_in_combined_table=True),
    Account(
        "spb",
        exported_funnels=(201, 202, 203),
        label="МСК",
        label_in_combined_table=False,
    ),
)
SOURCES = tuple(account.source for account in ACCOUNTS)

# Default report date. Jobs never read the system clock.
REPORT_DAY = date(2024, 1, 15)
UTC_OFFSET_SECONDS = 3 * 3600
EXPORT_START_TIME = time(21, 0)

# Values of the segment field: a patient's first visit and a repeat visit.
PRIMARY_SEGMENT = "Первичка"
REPEAT_SEGMENT = "Вторичка"
SEGMENTS = (PRIMARY_SEGMENT, REPEAT_SEGMENT)

# Status IDs of closed leads, shared by all funnels.
WON_STATUS_ID = 900
LOST_STATUS_ID = 901

PAYMENT_SLOTS = 25
PLANNED_SLOTS = 6

# Column names shared across jobs.
ENTITY_KEY = ["source", "id"]
MANAGER = "responsible_user"
SEGMENT = "lead_pervichkavtorichka"
CLINIC = "lead_klinika"
DOCTOR = "lead_konsdoktor_perv_doktor"
BOOKED_ON = "lead_data_zapis"
CONSULTED_ON = "lead_data_1oj_konsultatsii"
TREATED_ON = "lead_data_nachalo_lechenija"
LOSS_REASON = "lead_prichina_zakrytija_op"


def get_account(source: str) -> Account:
    """Return the account settings for `source`. Raise ValueError if the source is unknown."""
    if source not in SOURCES:
        raise ValueError(
            f"unknown source {source!r}; expected one of {', '.join(SOURCES)}"
        )
    return ACCOUNTS[SOURCES.index(source)]


def get_export_cutoff(day: date) -> int:
    """Return the start of a day's export in epoch seconds. Later updates go in the next export."""
    local_tz = timezone(timedelta(seconds=UTC_OFFSET_SECONDS))
    return int(datetime.combine(day, EXPORT_START_TIME, local_tz).timestamp())


# Personal data is removed from closed leads last updated before this time (epoch seconds).
RETENTION_CUTOFF = get_export_cutoff(REPORT_DAY - timedelta(days=365))
