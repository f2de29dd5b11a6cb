"""String predicates and display labels for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.schema import MISSING_MARKER

_WORD_CHARACTERS = r"\p{L}\p{N}"


def trim_text(text: Column | str) -> Column:
    """Trim leading and trailing spaces. Tabs and other whitespace are preserved as data."""
    return F.trim(text)


def is_missing(text: Column | str) -> Column:
    """Check for null or the missing-value marker, but not empty strings. Never returns null."""
    return F.coalesce(trim_text(text) == MISSING_MARKER, F.lit(True))


def brand_label(brand: Column | str) -> Column:
    """Capitalize each alphanumeric token: ``a-data`` becomes ``A-Data``.

    ``initcap`` is unsuitable because it only treats spaces as word boundaries.
    """

    def capitalize_token(token: Column) -> Column:
        capitalized = F.concat(
            F.upper(F.left(token, F.lit(1))), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(f"^[{_WORD_CHARACTERS}]"), capitalized).otherwise(
            token
        )

    pattern = F.lit(f"[{_WORD_CHARACTERS}]+|[^{_WORD_CHARACTERS}]+")
    return F.array_join(
        F.transform(F.regexp_extract_all(brand, pattern, 0), capitalize_token), ""
    )


def product_label(brand: Column, product_id: Column) -> Column:
    """Build a label such as ``acme - 17``. Returns null if either input is null."""
    return F.concat(brand, F.lit(" - "), product_id.cast("string"))


def category_paths(code: Column | str) -> Column:
    """Expand a dotted code into all its path prefixes: ``a..b`` becomes ``["", "a", "a.b"]``."""
    levels = F.array_remove(F.split(code, r"\."), "")
    depths = F.sequence(F.lit(0), F.size(levels))
    return F.transform(
        depths, lambda depth: F.array_join(F.slice(levels, 1, depth), ".")
    )
