"""Label cleaning as native column expressions.

All functions take and return ``Column`` objects and stay inside the JVM, so they run
in whole-stage code generation instead of per-row Python. Null in gives null out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: Java's White_Space property (``\s`` under the (?U) flag) plus
# the four information separators U+001C..U+001F, which Python also treats as space.
WHITESPACE_CLASS = r"[\s\x1c-\x1f]"
_EDGE_WHITESPACE = rf"(?U)^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
_WHITESPACE_RUN = rf"(?U){WHITESPACE_CLASS}+"
# A maximal run of letters or a maximal run of anything else.
_LETTER_OR_OTHER_RUN = r"(\p{L}+|\P{L}+)"
# Characters deleted from labels: full stop and comma.
PUNCTUATION_TO_REMOVE = ".,"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, newlines, no-break spaces)."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def collapse_whitespace(c: Column | str) -> Column:
    """Replace each run of Unicode white space with a single space."""
    return F.regexp_replace(_col(c), _WHITESPACE_RUN, " ")


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Any non-letter (apostrophe, hyphen, digit, space) ends a run, so ``o'fallon``
    becomes ``O'Fallon`` and ``wilkes-barre`` becomes ``Wilkes-Barre``. Spark's
    ``initcap`` only breaks words at spaces, hence the run-wise form.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(_LETTER_OR_OTHER_RUN), 1)
    fixed = F.transform(
        runs,
        lambda run: F.when(
            run.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 1 << 30))),
        ).otherwise(run),
    )
    return F.array_join(fixed, "")


def remove_punctuation(c: Column | str) -> Column:
    """Delete every full stop and comma."""
    return F.translate(_col(c), PUNCTUATION_TO_REMOVE, "")


def clean_label(c: Column | str) -> Column:
    """Strip, collapse white space, title-case, then drop dots and commas.

    The order matters and is kept on purpose: punctuation goes last, so ``reno .``
    becomes ``Reno `` with its trailing space, and cleaning twice may differ from once.
    """
    return remove_punctuation(title_case(collapse_whitespace(strip_whitespace(c))))


def clean_piece(c: Column | str) -> Column:
    """Strip white space and title-case; used for list items such as categories."""
    return title_case(strip_whitespace(c))


def similarity_key(c: Column | str) -> Column:
    """Prepare text for similarity scoring.

    Drops code points U+0080..U+00FF, turns every character that is not a letter or a
    digit into a space, lower-cases and trims spaces. The result is what the string
    similarity functions compare.
    """
    no_latin1 = F.regexp_replace(_col(c), r"[\x{80}-\x{FF}]", "")
    spaced = F.regexp_replace(no_latin1, r"[^\p{L}\p{N}]", " ")
    return F.regexp_replace(F.lower(spaced), r"^ +| +$", "")
