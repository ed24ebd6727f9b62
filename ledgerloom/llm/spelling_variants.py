"""Grouping spelling variants by composing a vocabulary with a one-edit transducer.

Words of a corpus are near if one inserted, deleted or replaced character turns one into the other.
All near pairs are the paths of ``V . E . V``: the minimal acceptor V of the vocabulary, composed with a
transducer E that copies a word but for one edit, and with V again. The composition is walked from its
initial states: as long as nothing is edited, both sides are in the same state of V, so what an edit
there can lead to is found once per state, however many words pass through it.

No acceptor of a whole vocabulary is built. A pair of words is told apart by its shorter length and by
the place of its edit; words are dealt to partitions by both, together with everything that must be
equal left and right of the edit. Halves of words come first; a partition with too many words is dealt
again by single places, where only the one or two edited characters can differ.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .rows import slices

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Partitions with more words than this are dealt again.
PARTITION_BOUND = 20_000

State = tuple[bool, dict[str, int]]


def acceptor(words: list[str]) -> list[State]:
    """Minimal automaton of sorted, different words; its last state is the initial one.

    A state is whether it accepts and where each character leads.
    """
    states: list[State] = []
    known: dict[tuple, int] = {}
    path: list[State] = [(False, {})]  # states of the last word, which may still grow
    last = ""

    def settle(depth: int) -> None:
        while len(path) > depth:
            accepts, arcs = path.pop()
            at = known.setdefault((accepts, *arcs.items()), len(states))
            if at == len(states):
                states.append((accepts, arcs))
            if path:
                path[-1][1][last[len(path) - 1]] = at

    for word in words:
        same = 0
        while same < len(last) and same < len(word) and last[same] == word[same]:
            same += 1
        settle(same + 1)
        path += [(False, {}) for _ in word[same:]]
        path[-1] = (True, path[-1][1])
        last = word
    settle(0)
    return states


def _common(states: list[State], p: int, q: int) -> Iterator[str]:
    """Everything that is accepted from both states."""
    open_ = [(p, q, "")]
    while open_:
        p, q, text = open_.pop()
        (p_accepts, p_arcs), (q_accepts, q_arcs) = states[p], states[q]
        if p_accepts and q_accepts:
            yield text
        open_ += [(to, q_arcs[c], text + c) for c, to in p_arcs.items() if c in q_arcs]


def edits(states: list[State], at: int) -> list[tuple[str, str]]:
    """Rests of all word pairs whose first difference is at this state, the shorter one first."""
    arcs = list(states[at][1].items())
    found = []
    for i, (c, to) in enumerate(arcs):
        for d, other in arcs[:i]:
            found += [(c + rest, d + rest) for rest in _common(states, to, other)]
        found += [(rest, c + rest) for rest in _common(states, at, to) if not rest.startswith(c)]
    return found


def near_pairs(words: list[str]) -> Iterator[tuple[str, str, int]]:
    """All pairs of different words one edit apart, the shorter first, and where they differ first."""
    states = acceptor(sorted(words))
    changed: dict[int, list[tuple[str, str]]] = {}
    open_ = [(len(states) - 1, "")]
    while open_:
        at, text = open_.pop()
        if at not in changed:
            changed[at] = edits(states, at)
        for a, b in changed[at]:
            yield text + a, text + b, len(text)
        open_ += [(to, text + c) for c, to in states[at][1].items()]


def word_counts(documents: DataFrame) -> DataFrame:
    """``word, n``: runs of Latin letters in all texts, A-Z in lower case, and how often each occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter[str] = Counter()
            for part in slices(iter([batch])):
                for text in part.column("text").to_pylist():
                    words.update(LETTERS.findall((text or b"").lower().decode(errors="replace")))
            columns = [pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "n"])

    texts = documents.select(F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _partition(first: Column, end: Column) -> Column:
    """Where a word goes for pairs of shorter length ``m`` that differ first in ``[first, end)``."""
    word = F.col("word")
    tail = F.greatest(F.col("m") - end, F.lit(0))
    fixed = (word.substr(F.lit(1), first), word.substr(F.char_length(word) - tail + 1, tail))
    return F.struct(first.alias("first"), end.alias("end"), F.xxhash64("m", first, end, *fixed).alias("part"))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word of a partition: how many near words it has there, and the most frequent one."""

    def found(group: dict[tuple, dict[str, int]]) -> list[tuple]:
        near: dict[str, list] = {}
        for (m, first, end, head, tail), words in group.items():
            if len(words) < 2:
                continue
            for a, b, place in near_pairs(list(words)):
                # Two longer words, or an edit further on, belong to another partition.
                if len(head) + len(a) + len(tail) != m or first + place >= end:
                    continue
                for one, other in ((a, b), (b, a)):
                    entry = near.setdefault(head + one + tail, [0, 0, ""])
                    entry[0] += 1
                    n, form = words[other], head + other + tail
                    if n > entry[1] or n == entry[1] and form < entry[2]:
                        entry[1:] = n, form
        return [(word, *entry) for word, entry in near.items()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else ([],) * 4
        types = (pa.string(), pa.int64(), pa.int64(), pa.string())
        arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, names=["word", "n_near", "form_n", "form"])

    part, group = None, {}
    for batch in batches:
        rows = []
        for number, m, first, end, word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if number != part:
                rows += found(group)
                part, group = number, {}
            rest = len(word) - max(m - end, 0)
            # Hashes may clash, so words are compared by what is really fixed.
            group.setdefault((m, first, end, word[:first], word[rest:]), {})[word[first:rest]] = n
        yield batch_of(rows)
    yield batch_of(found(group))


def near_words(vocabulary: DataFrame, *, partition_bound: int = PARTITION_BOUND) -> DataFrame:
    """``word, n_near, form, form_n`` for all words of ``word, n`` that have near words.

    ``form`` is the near word with the largest ``n``, the first in code-point order of several.
    """
    length = F.char_length("word")
    sized = vocabulary.select("word", "n", F.explode(F.array(length, length - 1)).alias("m"))
    half = F.floor(F.col("m") / 2).cast("int")
    halves = F.array(_partition(F.lit(0), half), _partition(half, F.col("m") + 1))
    dealt = sized.where("m > 0").select("*", F.explode(halves).alias("p")).select("word", "n", "m", "p.*")
    sizes = dealt.groupBy("part").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = dealt.join(sizes, "part")
    columns = ("part", "m", "first", "end", "word", "n")
    again = shared.where(F.col("size") > partition_bound)
    place = again.select("word", "n", "m", F.explode(F.sequence("first", F.col("end") - 1)).alias("at"))
    single = place.select("*", _partition(F.col("at"), F.col("at") + 1).alias("p")).select("word", "n", "m", "p.*")
    parts = shared.where(F.col("size") <= partition_bound).select(*columns).union(single.select(*columns))
    found = parts.repartition("part").sortWithinPartitions("part").mapInArrow(
        _search, "word string, n_near long, form_n long, form string"
    )
    # The smallest of (-n, form) is the most frequent form, and the first of several.
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")
    )


def spelling_variants(
    spark: SparkSession, documents: DataFrame, *, min_length: int = 6, min_count: int = 5, ratio: int = 5
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the corpus that is long and usual enough.

    ``form`` is the most frequent near word if it is at least ``ratio`` times (more than one) as frequent
    as the word, else NULL, and ``form_n`` its count; ``root`` is where following forms ends, the word
    itself if it has none. NULL and empty texts have no words, repeated rows count each time, and an
    empty table gives an empty result.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    checkpoint_dir(spark)
    usual = (F.col("n") >= min_count) & (F.char_length("word") >= min_length)
    vocabulary = word_counts(documents).where(usual).checkpoint()
    near = near_words(vocabulary)
    is_form = F.col("form_n") >= F.col("n") * ratio
    words = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n"),
    ).checkpoint()
    # Counts grow by the ratio with each step, which bounds the length of a chain; every join doubles the way.
    most = words.agg(F.max("form_n")).first()[0] or min_count
    steps = words.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(math.log(most / min_count, ratio), 1) + 1))):
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    rooted = words.join(steps, "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
