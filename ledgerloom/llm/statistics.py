"""Plain counts over a text, from which quality rules and classifiers are built."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rows import replace_column

#: Words are runs of anything but these bytes.
_SPACE = b" \t\n\x0b\x0c\r"
_CONTINUED = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_MARKS = bytes(i for i in range(33, 127) if not chr(i).isalnum())

FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_distinct long, top_words long, n_upper long, n_digits long, n_marks long, n_lines long"
)


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Words that lie in a window of ``size`` words found twice or more in the list."""
    windows = list(zip(*(words[i:] for i in range(size)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, free = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + size - max(i, free)
            free = i + size
    return covered


def count_text(text: bytes | None) -> tuple[int, ...]:
    """The counts named in ``FIELDS``, in that order; all zero for NULL or blank text.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` lines with a word that equal an earlier line, ``n_repeat_words`` words in
    three-word windows found twice or more, ``top_words`` the uses of the commonest word and
    ``n_marks`` ASCII punctuation.
    """
    text = text or b""
    words = text.split()
    if not words:
        return (0,) * 2 + (_among(text, _SYMBOLS),) + (0,) * 8
    lines = [line for line in text.split(b"\n") if line.strip()]
    counts = Counter(words)
    return (
        len(words),
        len(text.translate(None, _SPACE + _CONTINUED)),
        _among(text, _SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(counts),
        max(counts.values()),
        _among(text, _UPPER),
        _among(text, _DIGITS),
        _among(text, _MARKS),
        len(lines),
    )


def _among(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def text_statistics(documents: DataFrame, *keep: str | Column) -> DataFrame:
    """``doc_id``, the columns ``keep`` and the counts of ``FIELDS`` for every document."""
    texts = documents.select("doc_id", *keep, F.col("text").cast("binary").alias("text"))
    return replace_column(texts, "text", count_text, FIELDS)


def ratio(part: str, whole: str) -> Column:
    """``part / whole`` as a double, 0 where ``whole`` is 0."""
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0)).cast("double")
