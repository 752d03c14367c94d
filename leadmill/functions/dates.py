"""Calendar dates in the clinics' local time, whatever the session's time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    floor,
    lit,
    month,
    nullif,
    regexp_extract,
    substring,
    timestamp_seconds,
    translate,
    trunc,
    when,
    year,
)

from leadmill.settings import UTC_OFFSET_SECONDS

SECONDS_PER_DAY = 86_400
MAX_EPOCH_SECONDS = 253_402_300_799

# Exports show this date in place of any date before 1970.
PRE_EPOCH_FALLBACK_DATE = date(2011, 11, 11)

_POSITIVE_EPOCH_PATTERN = r"\A(?!0+\z)[0-9]{1,11}\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_YEAR_FIRST_DATE_PATTERN = (
    r"\A(?!0000)[0-9]{4}([-/][0-9]{2}[-/]|\.[0-9]{2}\.)[0-9]{2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?\z"
)


def epoch_to_local_date(epoch: Column, offset: int = UTC_OFFSET_SECONDS) -> Column:
    """The local date of epoch seconds."""
    days = floor((epoch.cast("double") + offset) / SECONDS_PER_DAY)
    return date_from_unix_date(days.try_cast("int"))


def epoch_text_date(json: Column) -> Column:
    """The local date of a custom value that, without quotes, is a positive epoch; else null."""
    digits = regexp_extract(translate(json, '"', ""), _POSITIVE_EPOCH_PATTERN, 0)
    return epoch_to_local_date(digits.try_cast("bigint"))


def is_on_local_date(instant: Column, days: Iterable[date]) -> Column:
    """Whether a timestamp falls on one of the local dates, in a form that Parquet can filter by."""
    matches = lit(False)
    for day in days:
        start = lit(
            (day - date(1970, 1, 1)).days * SECONDS_PER_DAY - UTC_OFFSET_SECONDS
        )
        end = start.cast("bigint") + SECONDS_PER_DAY
        matches |= (instant >= timestamp_seconds(start)) & (
            instant < timestamp_seconds(end)
        )
    return matches


def exported_date(
    epoch: Column,
    offset: int = UTC_OFFSET_SECONDS,
    before_epoch: date = PRE_EPOCH_FALLBACK_DATE,
) -> Column:
    """The date that exports show for epoch seconds: a stand-in before 1970, null after 9999."""
    return when(epoch < 0, lit(before_epoch)).when(
        epoch <= MAX_EPOCH_SECONDS - offset, epoch_to_local_date(epoch, offset)
    )


def lead_export_date(name: str) -> Column:
    """The exported date of one of a lead's own times, where 0 means that it is not set."""
    return exported_date(nullif(col(name), lit(0))).alias(name)


def parse_iso_date(text: Column) -> Column:
    """Text that is exactly a real yyyy-MM-dd as a date; anything else is null."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def normalize_date_text(text: Column) -> Column:
    """Rewrite a year-first date, with or without a time, as yyyy-MM-dd. Other text is unchanged."""
    day = translate(substring(text, 1, 10), "./", "--").try_cast("date")
    return coalesce(
        when(text.rlike(_YEAR_FIRST_DATE_PATTERN), day.cast("string")), text
    )


def month_start(day: str | Column) -> Column:
    return trunc(day, "month").alias("month_start")


def month_index(day: str | Column) -> Column:
    """A count of calendar months, so that two of them subtract to a distance."""
    return year(day) * 12 + month(day)
