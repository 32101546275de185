"""Text rules of the catalog, as native column expressions.

All of these run inside whole-stage code generation or as built-in
higher-order functions on the executors; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python treats as white space in str.split() / str.strip() and in
# the \s class of its re module, written as the inside of a Java regex class.
WS_CHARS = (r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}"
            r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
WS = f"[{WS_CHARS}]"
# The same characters as plain text.
WS_TEXT = ("\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
           "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")

# Neutral colour words, matched as substrings of the lower-cased colour.
NEUTRAL_COLOR_WORDS = ["black", "white", "grey", "beige"]

# Category families in priority order: the first family with a keyword that
# is a substring of the lower-cased category name wins; otherwise "Other".
CATEGORY_GROUPS = [
    ("Outerwear", ["coat", "jacket", "trench", "puffer"]),
    ("Sweats & Knitwear", ["hoodie", "sweat", "jumper", "knit"]),
    ("Tops", ["shirt", "tee", "t-shirt", "top"]),
    ("Bottoms", ["jean", "denim", "trouser", "pant"]),
    ("Dresses & Skirts", ["dress", "skirt"]),
    ("Footwear", ["shoe", "trainer", "boot", "sneaker"]),
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim Unicode white space at both ends, as Python's str.strip()."""
    return F.btrim(_col(c), F.lit(WS_TEXT))


def split_words(c) -> Column:
    """Split on runs of Unicode white space, as Python's str.split()."""
    stripped = strip_ws(c)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, f"{WS}+"))


def brand_from_name(c) -> Column:
    """Leading words of a product name that start upper-case.

    The brand is the run of leading words whose first character is a Unicode
    upper-case letter, joined by one space; when the first word is not
    capitalised it is the first word alone. A null or empty name has no
    brand; a name of white space only is 'Unknown'. All white space becomes
    plain spaces first, as patterns with the full list of it are slow.
    """
    name = _col(c)
    trimmed = F.btrim(F.translate(name, WS_TEXT, " " * len(WS_TEXT)))
    capital = r"\p{javaUpperCase}[^ ]*"
    lead = F.regexp_extract(trimmed, f"^(?:{capital}(?: +{capital})*|[^ ]+)", 0)
    return (
        F.when(name.isNull() | (name == ""), F.lit(None).cast("string"))
        .when(trimmed == "", F.lit("Unknown"))
        .otherwise(F.regexp_replace(lead, " +", " "))
    )


def normalize_brand(c) -> Column:
    """Matching key of a brand spelling.

    Lower-case, trim Unicode white space, keep only a-z, 0-9 and white space,
    then collapse white-space runs to one space. There is no second trim, so
    '& Co' keeps a leading space. Null becomes the empty string.
    """
    s = strip_ws(F.lower(_col(c)))
    s = F.regexp_replace(s, f"[^a-z0-9{WS_CHARS}]", "")
    s = F.regexp_replace(s, f"{WS}+", " ")
    return F.coalesce(s, F.lit(""))


def upper_count(c) -> Column:
    """Number of upper-case letters in a text."""
    return F.length(F.regexp_replace(_col(c), r"[^\p{javaUpperCase}]", ""))


def short_brand(c) -> Column:
    """Short chart label of a brand.

    Trim; when there is a comma keep up to 200 characters after the first
    one and trim again; keep the first space-separated token; drop '.', ','
    and right single quotes; an empty result is 'Unknown'.
    """
    t = F.trim(_col(c))
    comma = F.instr(t, ",")
    t = F.when(comma > 0, F.trim(F.substring(t, comma + 1, 200))).otherwise(t)
    token = F.substring_index(t, " ", 1)
    token = F.translate(token, ".,’", "")
    return F.when(token.isNull() | (token == ""), F.lit("Unknown")).otherwise(token)


def category_group(c) -> Column:
    """Category family of a category name by the keyword rules."""
    lowered = F.lower(_col(c))
    expr = None
    for group, words in CATEGORY_GROUPS:
        cond = None
        for w in words:
            hit = lowered.contains(w)
            cond = hit if cond is None else (cond | hit)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.otherwise(F.lit("Other"))


def clean_price(c) -> Column:
    """Numeric price from scraped text.

    Every character but 0-9 and '.' is removed and the rest read as a
    decimal; nothing left, or not one number (two dots), gives null.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9.]", "")
    # One number: digits with at most one dot, and at least one digit.
    one_number = digits.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$")
    return F.when(one_number, digits.try_cast("decimal(18,2)"))


def neutral_color(c) -> Column:
    """True when the lower-cased colour names a neutral; null is false."""
    pattern = "|".join(NEUTRAL_COLOR_WORDS)
    return F.coalesce(F.lower(_col(c)).rlike(pattern), F.lit(False))


def size_pieces(c) -> Column:
    """Comma pieces of a size list, each trimmed; empty pieces stay ''."""
    return F.transform(F.split(_col(c), ",", -1), lambda p: strip_ws(p))


def size_region(c) -> Column:
    """Sizing system named in a size label (case-sensitive)."""
    label = _col(c)
    return (F.when(label.contains("UK"), "UK")
            .when(label.contains("US"), "US")
            .when(label.contains("EU"), "EU")
            .otherwise("Other"))


def size_number(c) -> Column:
    """First run of digits in a size label, as a number."""
    run = F.regexp_extract(_col(c), r"([0-9]+)", 1)
    return F.when(run != "", run.cast("double"))


def main_material(c) -> Column:
    """Text before the first comma, untrimmed; null for empty text."""
    return F.substring_index(F.nullif(_col(c), F.lit("")), ",", 1)
