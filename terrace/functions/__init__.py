"""Column expressions shared by terrace jobs."""

from terrace.functions.columns import (
    day_fraction,
    hour_fraction,
    normalized_status,
    normalized_text,
    strip_accents,
    utc_date,
    utc_month,
    utc_wallclock,
    whole_days,
    words,
)
from terrace.functions.defaults import (
    DATE_SENTINEL,
    STRING_DEFAULT,
    TIMESTAMP_SENTINEL,
    default_for,
)
