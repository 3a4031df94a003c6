"""Expressions that parse and normalize free-text source fields into typed, canonical values."""

from chandlery.functions import literal, literal_list
from chandlery.functions.money import to_money
from chandlery.functions.text import (
    WHITE_SPACE_PATTERN,
    fold_case_and_accents,
    matches,
    regex_replace,
    title_case,
    trim,
)

# Canonical category names and the regex patterns that identify them. The first match wins.
CATEGORY_PATTERNS = {
    "Eletrônicos": "eletr",
    "Propulsão": "propu|^prop",
    "Ancoragem": "ancor|encor",
}

# Defaults for values missing from the source.
DEFAULT_CATEGORY = "Outros"
UNKNOWN_CITY = "Desconhecida"
UNKNOWN_STATE = "NA"

# Canonical stored values for sales channels and statuses.
STORE = "loja_fisica"
ONLINE = "ecommerce"
REPRESENTATIVE = "representante"
COMPLETED = "concluida"
CANCELLED = "cancelada"
RETURNED = "devolvida"


def parse_price(text: str) -> str:
    """Parse `R$ 1.234,50` or `1234.5`; dots are thousands separators only if a comma is present."""
    amount = trim(f"replace({text}, 'R$')")
    number = f"replace(if(contains({text}, ','), translate({amount}, ',.', '.'), {amount}), ' ')"
    is_decimal = matches(number, r"^[+-]?(?:\d++\.?\d*|\.\d+)\z")
    return f"if({is_decimal}, {to_money(number)}, NULL)"


def normalize_category(category: str) -> str:
    """Map a category to its canonical name; unmatched values are kept in title case."""
    trimmed = trim(category)
    is_letter_spaced = matches(
        trimmed,
        rf"^[^{WHITE_SPACE_PATTERN}]{{1,2}}(?:{WHITE_SPACE_PATTERN}++[^{WHITE_SPACE_PATTERN}]{{1,2}}){{2,}}+\z",
    )
    collapsed = f"if({is_letter_spaced}, {regex_replace(trimmed, WHITE_SPACE_PATTERN)}, {trimmed})"
    when_clauses = " ".join(
        f"WHEN {matches('plain', pattern)} THEN {literal(name)}"
        for name, pattern in CATEGORY_PATTERNS.items()
    )
    # The one-element array binds the normalized text to a lambda variable so it is evaluated once.
    canonical = f"transform(array({fold_case_and_accents(collapsed)}), plain -> CASE {when_clauses} END)[0]"
    return (
        f"coalesce({canonical}, {title_case(collapsed)}, {literal(DEFAULT_CATEGORY)})"
    )


def is_valid_email(address: str) -> str:
    """Check for the form `name@host.domain`, ignoring surrounding whitespace; null is invalid."""
    allowed_char = f"[^@{WHITE_SPACE_PATTERN}]"
    email_pattern = rf"^{WHITE_SPACE_PATTERN}*+{allowed_char}++@(?={allowed_char}++{WHITE_SPACE_PATTERN}*+\z){allowed_char}+\.{allowed_char}"
    return f"coalesce({matches(address, email_pattern)}, false)"


def normalize_person_name(name: str) -> str:
    """Trim a name and convert it to title case."""
    return title_case(trim(name))


def split_location(location: str, state_codes: str) -> tuple[str, str]:
    """Extract city and state from a location that lists them in any order, such as `PB/Cabedelo`.

    `state_codes` is the array of valid codes. A hyphen is a separator only with whitespace on both
    sides, so hyphenated city names are preserved. If several states appear, the last one is used.
    """
    separator = rf"[/,|]|-(?<={WHITE_SPACE_PATTERN}-)(?={WHITE_SPACE_PATTERN})"
    # Match only from the start of a whitespace run to keep the regex search linear.
    padded_separator = rf"(?:{WHITE_SPACE_PATTERN}(?<!{WHITE_SPACE_PATTERN}{WHITE_SPACE_PATTERN}){WHITE_SPACE_PATTERN}*+)?(?:{separator}){WHITE_SPACE_PATTERN}*+"
    tokens = f"split({trim(location)}, {literal(padded_separator)})"
    is_state = f"length(piece) <= 2 AND array_contains({state_codes}, upper(piece))"
    city = (
        f"array_join(filter({tokens}, piece -> piece <> '' AND NOT ({is_state})), ', ')"
    )
    state = f"upper(try_element_at(filter({tokens}, piece -> {is_state}), -1))"
    return (
        f"coalesce(nullif({city}, ''), {literal(UNKNOWN_CITY)})",
        f"coalesce({state}, {literal(UNKNOWN_STATE)})",
    )


def normalize_channel(channel: str) -> str:
    """Normalize a channel to lowercase ASCII letters (`E-commerce` to `ecommerce`); null if empty."""
    normalized = regex_replace(
        regex_replace(fold_case_and_accents(channel), "[^a-z]+"), "^lojafisica$", STORE
    )
    return _clean_if_needed(
        channel, (STORE, ONLINE, REPRESENTATIVE), f"nullif({normalized}, '')"
    )


def normalize_status(status: str) -> str:
    """Trim a status and convert it to lowercase."""
    return _clean_if_needed(
        status, (COMPLETED, CANCELLED, RETURNED), f"lower({trim(status)})"
    )


def _clean_if_needed(
    text: str, canonical_values: tuple[str, ...], cleaned_expr: str
) -> str:
    """Skip the cleaning expression for already canonical values, a fast path for most rows."""
    return f"if({text} IN ({literal_list(canonical_values)}), {text}, {cleaned_expr})"


def is_finite(value: str) -> str:
    """Check that a double is neither infinite nor NaN, which Spark orders above infinity."""
    return f"(abs({value}) < double('infinity'))"
