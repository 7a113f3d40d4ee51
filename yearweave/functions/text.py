"""String predicates and normalization for names and descriptions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Detail links use the syntax [text](#dod:topic).
_LINK_MARKER = "(#dod:"
_GREEDY_LINK_PATTERN = r"\(#dod:[^\n]*\)"
_SINGLE_LINK_PATTERN = r"\(#dod:[^\n)]*+\)"


def strip_detail_links(text: Column, per_link: bool = False) -> Column:
    """Remove the targets and brackets of detail links. Text without a link keeps its brackets.

    The published rule is greedy: it removes everything from a line's first link target to its last
    closing parenthesis. With `per_link`, text between links is preserved.
    """
    pattern = _SINGLE_LINK_PATTERN if per_link else _GREEDY_LINK_PATTERN
    stripped = F.translate(F.regexp_replace(text, pattern, ""), "[]", "")
    return F.when(text.contains(_LINK_MARKER), stripped).otherwise(text)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def is_not_blank(text: Column) -> Column:
    """Check whether the text contains a non-space character. Returns null for null input."""
    return F.trim(text) != ""


def normalize_name(name: Column) -> Column:
    """Trim and lowercase a name for matching."""
    return F.lower(F.trim(name))


def has_whitespace(name: Column) -> Column:
    """Check whether the name contains Unicode whitespace, including non-breaking spaces."""
    return name.rlike(r"\p{IsWhite_Space}")


def has_upper(name: Column) -> Column:
    """Check whether the name differs from its Unicode lowercase form."""
    return name != F.lower(name)
