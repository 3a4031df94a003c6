"""Date parsing and formatting expressions, independent of the session's locale and time zone."""

from collections.abc import Mapping, Sequence

from chandlery.functions import literal_list
from chandlery.functions.text import WHITE_SPACE_PATTERN, matches, regex_replace

# Calendar labels used in reports.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)
WEEKDAY_NAMES = ("Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado", "Domingo")
ENGLISH_WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Peak boating season: the Southern Hemisphere summer and the July holidays.
HIGH_SEASON_MONTHS = (12, 1, 2, 7)

_YEAR_PATTERN = r"((?!0000)\d{4})"
_DAY_OR_MONTH_PATTERN = r"(\d\d?)"


def parse_sale_date(text: str) -> str:
    """Parse `2024-03-09` or `09-03-2024`, returning null for invalid input.

    Surrounding whitespace and missing leading zeros are accepted. The two exact formats cover
    nearly all source rows and take a fast path that skips the more expensive regex replacement.
    """
    year_first = f"{_YEAR_PATTERN}-{_DAY_OR_MONTH_PATTERN}-{_DAY_OR_MONTH_PATTERN}"
    day_first = f"{_DAY_OR_MONTH_PATTERN}-{_DAY_OR_MONTH_PATTERN}-{_YEAR_PATTERN}"
    fallback_pattern = (
        rf"^{WHITE_SPACE_PATTERN}*(?:{year_first}|{day_first}){WHITE_SPACE_PATTERN}*\z"
    )
    return _parse_date(
        text,
        {
            r"^[1-9]\d\d\d-\d\d-\d\d\z": text,
            r"^\d\d-\d\d-[1-9]\d\d\d\z": _to_year_first(text),
            fallback_pattern: regex_replace(text, fallback_pattern, "$1$6-$2$5-$3$4"),
        },
    )


def parse_price_date(text: str) -> str:
    """Parse the `31/12/2023` format, with optional leading zeros; return null for anything else."""
    fallback_pattern = (
        rf"^{_DAY_OR_MONTH_PATTERN}/{_DAY_OR_MONTH_PATTERN}/{_YEAR_PATTERN}\z"
    )
    return _parse_date(
        text,
        {
            r"^\d\d/\d\d/[1-9]\d\d\d\z": _to_year_first(text),
            fallback_pattern: regex_replace(text, fallback_pattern, "$3-$2-$1"),
        },
    )


def _parse_date(text: str, iso_expr_by_pattern: Mapping[str, str]) -> str:
    """Parse a date using the year-first expression of the first pattern that matches `text`."""
    when_clauses = (
        f"WHEN {matches(text, pattern)} THEN {iso_expr}"
        for pattern, iso_expr in iso_expr_by_pattern.items()
    )
    return f"try_cast(CASE {' '.join(when_clauses)} END AS date)"


def _to_year_first(text: str) -> str:
    return f"concat_ws('-', substr({text}, 7, 4), substr({text}, 4, 2), substr({text}, 1, 2))"


def to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def date_key(date: str) -> str:
    """Convert a date to an integer yyyymmdd key."""
    return f"(year({date}) * 10000 + month({date}) * 100 + day({date}))"


def date_from_key(key: str) -> str:
    """Convert an integer yyyymmdd key to a date."""
    return f"make_date(int({key} DIV 10000), int({key} DIV 100 % 100), {key} % 100)"


def month_from_key(key: str) -> str:
    """Convert an integer yyyymmdd key to the first day of its month."""
    return f"make_date(int({key} DIV 10000), int({key} DIV 100 % 100), 1)"


def month_index(date: str) -> str:
    """Return a sequential index that increases by one per calendar month."""
    return f"(year({date}) * 12 + month({date}))"


def year_month(date: str) -> str:
    """Format a date as a year-month string, such as `2024-03`."""
    return f"substr(string({date}), 1, 7)"


def month_name(date: str) -> str:
    """Return the Portuguese month name for a date."""
    return f"element_at(array({literal_list(MONTH_NAMES)}), month({date}))"


def weekday_name(date: str, names: Sequence[str] = WEEKDAY_NAMES) -> str:
    """Return the weekday name for a date. `names` must start with Monday."""
    return f"element_at(array({literal_list(names)}), weekday({date}) + 1)"


def is_high_season(month: str) -> str:
    """Check whether a month number falls in the peak boating season."""
    return f"({month} IN ({literal_list(HIGH_SEASON_MONTHS)}))"
