"""Native column expressions shared by the jobs."""

from scanboard.functions.money import annual_price, euro_amount, to_cents
from scanboard.functions.text import (
    empty_to_null,
    form_encode,
    has_cyrillic,
    html_escape,
    is_null_or_empty,
    leading_int,
    normalize_text,
    transliterate_bg,
    uri_component,
    utrim,
)
from scanboard.functions.time import add_months, epoch_to_ts, iso_weekday, local_ts, ts_lit, week_start

__all__ = [
    "add_months", "annual_price", "empty_to_null", "epoch_to_ts", "euro_amount", "form_encode",
    "has_cyrillic", "html_escape", "is_null_or_empty", "iso_weekday", "leading_int", "local_ts",
     "transliterate_bg", "ts_lit", "uri_component", "utrim", "week_start",
]
