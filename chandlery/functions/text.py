"""Unicode-aware text expressions."""

import unicodedata

from chandlery.functions import literal

# The characters with Unicode's White_Space property, and the equivalent regex.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_PATTERN = r"\p{IsWhite_Space}"

# Maps each accented lowercase Latin letter to the base letter of its NFD decomposition.
_ACCENT_MAP = {
    letter: base
    for letter in map(chr, range(0xC0, 0x1F00))
    if "a" <= (base := unicodedata.normalize("NFD", letter)[0]) <= "z"
}


def matches(text: str, pattern: str) -> str:
    """Return a SQL predicate that tests whether the text contains a match for a Java regex."""
    return f"regexp_like({text}, {literal(pattern)})"


def regex_replace(text: str, pattern: str, replacement: str = "") -> str:
    """Return a SQL expression that replaces every match of a Java regex in the text."""
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def trim(text: str) -> str:
    """Strip Unicode whitespace from both ends; Spark's built-in `trim` only strips ASCII spaces."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def fold_case_and_accents(text: str) -> str:
    """Lowercase text and strip precomposed and combining accents to normalise it for comparison."""
    accented = "".join(_ACCENT_MAP)
    unaccented = "".join(_ACCENT_MAP.values())
    return regex_replace(
        f"translate(lower({text}), '{accented}', '{unaccented}')", r"\p{Mn}"
    )


def title_case(text: str) -> str:
    """Capitalise each run of letters, including those after hyphens and apostrophes.

    Text with only common Latin letters and spaces uses `initcap`, which is equivalent for such
    input and much faster.
    """
    can_use_initcap = matches(text, r"^[A-Za-zÀ-ÖØ-Þà-öø-þ ]*+\z")
    token_pattern = literal(r"\p{L}+|\P{L}+")
    is_word = matches("run", r"^\p{L}")
    capitalized = (
        "upper(left(run, 1)) || substr(lower(run), length(lower(left(run, 1))) + 1)"
    )
    tokens = f"transform(regexp_extract_all({text}, {token_pattern}, 0), run -> if({is_word}, {capitalized}, run))"
    return f"if({can_use_initcap}, initcap({text}), array_join({tokens}, ''))"
