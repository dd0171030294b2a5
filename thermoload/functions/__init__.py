"""Column expressions shared by the jobs: name keys, calendar dates, text fields."""

from thermoload.functions.dates import reading_date, real_date
from thermoload.functions.keys import name_key, nfc

__all__ = ["name_key", "nfc", "reading_date", "real_date"]
