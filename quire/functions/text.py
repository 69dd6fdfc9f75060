"""Column expressions for Markdown and plain text.

All are built-in Spark expressions (no Python UDFs), so they run inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks recognised by Python's str.splitlines() once CR is gone.
LINE_BREAKS = "\n|\u000b|\u000c|\u001c|\u001d|\u001e|\u0085|\u2028|\u2029"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_cr(c) -> Column:
    """Remove every carriage return."""
    return F.regexp_replace(col(c), "\r", "")


def normalize_newlines(c) -> Column:
    """CR LF and a lone CR both become LF."""
    return F.regexp_replace(col(c), "\r\n?", "\n")


# The characters Python's str.strip() removes by default.
WHITESPACE = ("\t\n\u000b\u000c\r\u001c\u001d\u001e\u001f \u0085\u00a0\u1680\u2000\u2001\u2002\u2003"
              "\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def strip(c) -> Column:
    """Remove leading and trailing whitespace of any kind (a character-set trim, no regex)."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def rstrip(c) -> Column:
    return F.rtrim(col(c), F.lit(WHITESPACE))


def lstrip(c) -> Column:
    return F.ltrim(col(c), F.lit(WHITESPACE))


def is_blank(c) -> Column:
    """True for null, empty or whitespace-only text."""
    return F.coalesce(~col(c).rlike(r"(?U)\S"), F.lit(True))


def count_words(c) -> Column:
    """Number of maximal runs of non-whitespace characters."""
    return F.regexp_count(col(c), F.lit(r"(?U)\S+")).cast("long")


def n_chars(c) -> Column:
    """Length in Unicode code points."""
    return F.char_length(col(c)).cast("long")


def lines(c) -> Column:
    """The text split at LF, keeping empty lines (like str.split('\\n'))."""
    return F.split(col(c), "\n", -1)


def splitlines(c) -> Column:
    """The text split at every line break Python's splitlines() knows."""
    return F.split(col(c), LINE_BREAKS, -1)


def strip_frontmatter(c) -> Column:
    """Drop a leading front-matter block and the blank lines after it.

    When the text starts with ``---``, everything up to and including the next
    line that is ``---`` plus optional spaces goes, then leading LFs. Text
    without a closing line is left whole.
    """
    return F.regexp_replace(col(c), r"(?s)\A---[^\n]*\n(?:.*?\n)??---[ ]*(?:\n|\z)\n*", "")


def first_match(c, pattern: str, group: int = 1) -> Column:
    """The first regex match group, or null when the pattern does not match."""
    c = col(c)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def slug(c, width: int = 50, min_cut: int = 10) -> Column:
    """Lower-case ASCII slug of letters and digits joined by ``_``.

    Runs of other characters become one ``_`` and edge ``_`` go. Slugs longer
    than ``width`` are cut to ``width``; if the cut holds a ``_`` past index
    ``min_cut``, it is cut again before the last one.
    """
    s = F.regexp_replace(F.regexp_replace(F.lower(col(c)), "[^a-z0-9]+", "_"), "^_+|_+$", "")
    cut = F.substring(s, 1, width)
    last = F.length(cut) - F.locate("_", F.reverse(cut))  # 0-based index of last '_'
    has_us = F.locate("_", cut) > 0
    recut = F.when(has_us & (last > min_cut), F.substring(cut, 1, last)).otherwise(cut)
    return F.when(F.length(s) > width, recut).otherwise(s)


def title_case_runs(c) -> Column:
    """Upper-case the first letter of each run of letters, lower-case the rest.

    Unlike ``initcap``, a run starts after any non-letter, so ``WELL-MADE``
    becomes ``Well-Made``. Letters are Unicode letters.
    """
    low = F.lower(col(c))
    # Split into letter runs and the gaps between them; keep both in order.
    parts = F.regexp_extract_all(low, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.array_join(
        F.transform(parts, lambda p: F.when(p.rlike(r"^\p{L}"),
                                            F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
                    .otherwise(p)), "")


def capitalize(c) -> Column:
    """First character upper-cased, the rest lower-cased (Python str.capitalize)."""
    c = col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def nstruct(**fields) -> Column:
    """A struct with named fields; safe for lambda variables inside higher-order functions."""
    return F.named_struct(*[x for k, v in fields.items() for x in (F.lit(k), v)])
