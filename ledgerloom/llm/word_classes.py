"""Scoring texts with a class-based bigram model whose classes are learned by exchange.

Every word belongs to one class. A text's probability is the product of class transitions and of each
word's share in its class::

    P(word | word before) = P(class | class before) * P(word | class)

Classes are found by exchange: a word moves to the class that makes its neighbours most likely. Words
that make up at least ``share`` of all tokens can never be more than ``1 / share``; their classes are
known to every task, and they are exchanged in rounds over the counts of all their pairs. All other
words, however many the corpus has, are then placed once by the classes of their usual neighbours.
Rounds move half of the words at a time, so that two neighbours do not swap places forever.

Words never seen in training share what is taken off the counts of known words, class by class, and
are one further word of the vocabulary, as in the unigram model beside it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..session import checkpoint_dir
from .blocks import in_blocks, pack, unpack, with_answers

#: The token after the last word of a text; no word contains a line break.
END = b"\n"
#: Taken off the count of every known word for the unknown ones.
DISCOUNT = 0.5
#: Added to counts of transitions, so that none is impossible.
SMOOTHING = 0.5

BLOCK = (
    "doc_id {}, held_out boolean, seat int, n_tokens long, "
    "words array<binary>, counts array<long>, tokens binary, lengths binary, trained binary"
)


class Slots(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def read_block(batches: list[pa.RecordBatch]) -> dict:
    """One row per text; the first also holds the block's different words and all its tokens."""
    slots, texts = Slots({END: 0}), []
    for batch in batches:
        for text in batch.column("text").to_pylist():
            words = (text or b"").lower().split()
            texts.append(np.fromiter(map(slots.__getitem__, [*words, END]), np.uint32, len(words) + 1))
    doc_id, held_out = (
        pa.chunked_array([b.column(c) for b in batches]).combine_chunks() for c in ("doc_id", "held_out")
    )
    lengths, tokens = np.fromiter(map(len, texts), np.int64, len(texts)), np.concatenate(texts)
    trained = ~held_out.to_numpy(zero_copy_only=False)
    counts = np.bincount(tokens[np.repeat(trained, lengths)], minlength=len(slots))
    return {
        "doc_id": doc_id, "held_out": held_out, "n_tokens": lengths, "seat": np.arange(len(lengths), dtype=np.int32),
        "words": [list(slots)], "counts": [counts], "tokens": [pack(tokens)], "lengths": [pack(lengths)],
        "trained": [pack(trained)],
    }


def _map(df: DataFrame, work: Callable, schema: str) -> DataFrame:
    """``work(batch)`` for every batch: a dictionary of columns, or None for no rows."""
    made = StructType.fromDDL(schema)
    arrow = to_arrow_schema(made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (columns := work(batch)):
                arrays = [pa.array(columns[f.name], f.type) for f in arrow]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return df.mapInArrow(run, made)


def each_block(blocks: DataFrame, work: Callable, schema: str) -> DataFrame:
    """``work(block, words, tokens, trained)`` for every block; ``trained`` marks tokens to learn from."""
    columns = ("block", "words", "tokens", "lengths", "trained")
    made = StructType.fromDDL(schema)
    arrow = to_arrow_schema(made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block, words, *packed = (batch.column(c)[row].as_py() for c in columns)
                tokens, lengths, trained = map(unpack, packed)
                columns_made = work(block, words, tokens, np.repeat(trained, lengths).astype(bool))
                arrays = [pa.array(columns_made[f.name], f.type) for f in arrow]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return blocks.where("words is not null").select(*columns).mapInArrow(run, made)


def frequent_pairs(blocks: DataFrame, frequent: dict[bytes, int]) -> DataFrame:
    """``word, other, after, n``: how often frequent words stand next to each other, seen from both."""
    size = len(frequent)

    def count(_block: int, words: list[bytes], tokens: np.ndarray, trained: np.ndarray) -> dict:
        number = np.fromiter((frequent.get(w, -1) for w in words), np.int64, len(words))[tokens]
        before = np.concatenate([[frequent.get(END, -1)], number[:-1]])
        used = trained & (number >= 0) & (before >= 0)
        pairs, n = np.unique(before[used] * size + number[used], return_counts=True)
        return {"a": pairs // size, "b": pairs % size, "n": n}

    pairs = each_block(blocks, count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    sides = F.explode(
        F.array(
            F.struct(F.col("a").alias("word"), F.col("b").alias("other"), F.lit(1).alias("after")),
            F.struct(F.col("b").alias("word"), F.col("a").alias("other"), F.lit(0).alias("after")),
        )
    )
    return pairs.select("n", sides.alias("s")).select("s.*", "n").repartition("word")


def preferences(matrix: np.ndarray) -> np.ndarray:
    """How much each neighbour speaks for each class: classes before a word first, then those after it."""
    inside = np.log(matrix.sum(1) + SMOOTHING * len(matrix))
    return np.vstack([np.log(matrix + SMOOTHING) - inside, np.log(matrix.T + SMOOTHING) - inside])


def exchange(contexts: np.ndarray, old: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Best class of each word, by how often each class stands before and after it.

    A word's own share is taken out of its old class first; else a frequent word could never leave it.
    """
    rows = np.arange(len(old))
    gain = contexts @ preferences(matrix)
    around = np.hstack([matrix.T[old], matrix[old]]) - contexts
    inside = matrix.sum(1)[old] - contexts[:, len(matrix) :].sum(1)
    logs = np.log(np.maximum(around, 0) + SMOOTHING)
    logs -= np.log(np.maximum(inside, 0) + SMOOTHING * len(matrix))[:, None]
    gain[rows, old] = (contexts * logs).sum(1)
    return gain.argmax(1)


def likelihood(matrix: np.ndarray) -> float:
    """Log likelihood of the class pairs, up to what does not depend on the classes."""

    def entropy(n: np.ndarray) -> float:
        return float((n * np.log(np.maximum(n, 1))).sum())

    return entropy(matrix) - entropy(matrix.sum(0)) - entropy(matrix.sum(1))


def _matrix(cells: DataFrame, classes: int) -> np.ndarray:
    """``cell, n`` rows summed up to a square matrix."""
    matrix = np.zeros(classes * classes)
    for cell, n in cells.groupBy("cell").agg(F.sum("n")).collect():
        matrix[cell] = n
    return matrix.reshape(classes, classes)


def learn_classes(pairs: DataFrame, words: int, classes: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Class of each frequent word, and how often each class follows each other one."""

    def counted(belongs: np.ndarray) -> np.ndarray:
        def count(batch: pa.RecordBatch) -> dict:
            word, other, n = (batch.column(c).to_numpy() for c in ("word", "other", "n"))
            sums = np.bincount(belongs[word] * classes + belongs[other], n)
            return {"cell": np.flatnonzero(sums), "n": sums[sums > 0].astype(np.int64)}

        return _matrix(_map(pairs.where("after = 1"), count, "cell int, n long"), classes)

    def moved(belongs: np.ndarray, matrix: np.ndarray, turn: int) -> np.ndarray:
        def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = [b for b in batches if b.num_rows]
            if not held:
                return
            word, other, after, n = (np.concatenate([b.column(i).to_numpy() for b in held]) for i in range(4))
            own, row = np.unique(word, return_inverse=True)
            cell = (row * 2 + after) * classes + belongs[other]
            contexts = np.bincount(cell, n, len(own) * 2 * classes).reshape(len(own), -1)
            best = exchange(contexts, belongs[own], matrix)
            columns = [pa.array(own, pa.int32()), pa.array(best, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "class"])

        half = pairs.where(F.col("word") % 2 == turn % 2).select("word", "other", "after", "n")
        found = np.array(half.mapInArrow(move, "word int, class int").collect(), np.int64).reshape(-1, 2)
        belongs = belongs.copy()
        belongs[found[:, 0]] = found[:, 1]
        return belongs

    belongs = np.arange(words) % classes
    matrix = counted(belongs)
    best = belongs, matrix
    for turn in range(rounds):
        belongs = moved(belongs, matrix, turn)
        matrix = counted(belongs)
        if likelihood(matrix) > likelihood(best[1]):
            best = belongs, matrix
    return best


def place_words(uses: DataFrame, frequent: dict[bytes, int], belongs: np.ndarray, matrix: np.ndarray) -> DataFrame:
    """``word, n, class`` of every word seen in training, from its uses ``word, n, contexts`` in the blocks."""
    weights, width = preferences(matrix), 2 * len(matrix)
    fixed = {w: int(belongs[i]) for w, i in frequent.items()}

    def placed(words: list[bytes], n: np.ndarray, contexts: np.ndarray) -> pa.RecordBatch:
        best = (contexts @ weights).argmax(1).tolist()
        classes = [fixed.get(w, b) for w, b in zip(words, best, strict=True)]
        columns = [pa.array(words, pa.binary()), pa.array(n, pa.int64()), pa.array(classes, pa.int32())]
        return pa.RecordBatch.from_arrays(columns, names=["word", "n", "class"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last word of a batch may go on in the next one.
        words, n, contexts = [], np.zeros(0, np.int64), np.zeros((0, width))
        for batch in batches:
            if not batch.num_rows:
                continue
            word, codes = batch.column("word"), batch.column("contexts")
            new = np.ones(len(word), bool)
            new[1:] = pc.not_equal(word[1:], word[:-1]).to_numpy(zero_copy_only=False)
            run = new.cumsum() - 1
            heads = word.filter(pa.array(new)).to_pylist()
            sums = np.bincount(run, batch.column("n").to_numpy()).astype(np.int64)
            flat = np.frombuffer(b"".join(codes.to_pylist()), np.uint8)
            cell = np.repeat(run, pc.binary_length(codes).to_numpy()) * width + flat
            table = np.bincount(cell, minlength=len(heads) * width).reshape(len(heads), width).astype(float)
            if words and words[0] == heads[0]:
                sums[0] += n[0]
                table[0] += contexts[0]
            elif words:
                yield placed(words, n, contexts)
            yield placed(heads[:-1], sums[:-1], table[:-1])
            words, n, contexts = heads[-1:], sums[-1:], table[-1:]
        yield placed(words, n, contexts)

    dealt = uses.where("n > 0").select("word", "n", "contexts").repartition("word").sortWithinPartitions("word")
    return dealt.mapInArrow(place, "word binary, n long, class int")


def word_uses(blocks: DataFrame, frequent: dict[bytes, int], belongs: np.ndarray, classes: int) -> DataFrame:
    """``block, slot, word, n, contexts`` of every different word of a block.

    ``contexts`` has one byte per frequent neighbour of a rarer word in the texts to learn from: its
    class, plus the number of classes if it comes after the word.
    """

    of = np.append(belongs, -1)  # number -1 stands for all rarer words

    def find(block: int, words: list[bytes], tokens: np.ndarray, trained: np.ndarray) -> dict:
        number = np.fromiter((frequent.get(w, -1) for w in words), np.int64, len(words))
        known = of[number][tokens]
        rare = trained & (known < 0)
        before = np.concatenate([[of[frequent.get(END, -1)]], known[:-1]])
        after = np.concatenate([known[1:], [-1]])
        left, right = rare & (before >= 0), rare & (after >= 0)
        slot = np.concatenate([tokens[left], tokens[right]])
        code = np.concatenate([before[left], after[right] + classes]).astype(np.uint8)
        ends = np.bincount(slot, minlength=len(words)).cumsum()
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        data = code[slot.argsort(kind="stable")]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return {
            "block": np.full(len(words), block), "slot": np.arange(len(words)), "word": words,
            "n": np.bincount(tokens[trained], minlength=len(words)),
            "contexts": pa.Array.from_buffers(pa.binary(), len(words), buffers),
        }

    return each_block(blocks, find, "block long, slot int, word binary, n long, contexts binary")


def transitions(matrix: np.ndarray, totals: np.ndarray, types: np.ndarray) -> np.ndarray:
    """Log10 probability of each class after each other; the last row and column stand for unknown words."""
    share = totals / max(totals.sum(), 1)
    follow = (matrix + SMOOTHING * share) / (matrix.sum(1) + SMOOTHING)[:, None]
    unknown = np.divide(DISCOUNT * types, totals, out=np.zeros(len(totals)), where=totals > 0)
    around = share * unknown / max((share * unknown).sum(), 1e-300)
    follow = np.vstack([follow, around @ follow])
    with np.errstate(divide="ignore"):
        return np.log10(np.column_stack([follow, follow @ unknown]))


def score_texts(
    spark: SparkSession, documents: DataFrame, *, share: float = 2e-5, classes: int = 64, rounds: int = 10
) -> DataFrame:
    """Log10 probabilities of every text under the class model and a unigram model.

    Tokens are words between ASCII white space, A-Z in lower case, and one end per text. Documents whose
    crc32 of the id is divisible by ten are held out; all others are learned from. Returns ``doc_id,
    held_out, n_tokens, n_known`` (tokens seen in training), ``train_tokens, base_score`` (unigrams with
    0.1 added to each count), ``score`` and ``perplexity`` per token. ``classes`` is 126 at most.

    A NULL or empty text is a lone end; NULL ids are learned from; repeated rows count each time. With
    nothing to learn from, the end and all words are unknown and certain, which gives scores of zero.
    """
    checkpoint_dir(spark)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    texts = documents.select("doc_id", held_out.alias("held_out"), F.col("text").cast("binary").alias("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    blocks = in_blocks(texts, read_block, BLOCK.format(id_type), bound=1 << 25).checkpoint()

    train_tokens = blocks.where("not held_out").agg(F.sum("n_tokens")).first()[0] or 0
    counted = blocks.where("words is not null").select(F.explode(F.arrays_zip("words", "counts")).alias("w"))
    usual = counted.groupBy("w.words").agg(F.sum("w.counts").alias("n")).where(F.col("n") > share * train_tokens)
    # At most 1 / share words can each have that share of all tokens.
    frequent = {bytes(w): i for i, (w, _) in enumerate(usual.orderBy(F.desc("n"), "words").collect())}

    pairs = frequent_pairs(blocks, frequent).checkpoint()
    belongs, matrix = learn_classes(pairs, len(frequent), classes, rounds)
    uses = word_uses(blocks, frequent, belongs, classes)
    vocabulary = place_words(uses, frequent, belongs, matrix).checkpoint()
    totals, types = np.zeros((2, classes))
    for c, n, different in vocabulary.groupBy("class").agg(F.sum("n"), F.count(F.lit(1))).collect():
        totals[c], types[c] = n, different
    size = types.sum()

    def look_at(rows: pa.Table, found: pa.Table) -> dict:
        head = rows.filter(rows["tokens"].is_valid()).slice(0, 1)
        tokens, lengths = (unpack(head[c][0].as_py()) for c in ("tokens", "lengths"))
        n, of = np.zeros(tokens.max() + 1), np.full(tokens.max() + 1, classes)
        slots = found["slot"].to_numpy()
        n[slots], of[slots] = found["n"].to_numpy(), found["class"].to_numpy()
        base = np.log10((n + 0.1) / (train_tokens + 0.1 * (size + 1)))
        inside = np.log10(np.where(n > 0, n - DISCOUNT, 1) / np.where(n > 0, np.append(totals, 1)[of], 1))
        starts, seat = np.concatenate([[0], lengths.cumsum()[:-1]]), rows["seat"].to_numpy()
        sums = [np.add.reduceat(v[tokens], starts)[seat] for v in ((n > 0).astype(np.int64), base, inside)]
        line = of[tokens].astype(np.uint8).tobytes()
        lines = [line[a : a + b] for a, b in zip(starts[seat].tolist(), lengths[seat].tolist(), strict=True)]
        return {c: rows[c] for c in ("doc_id", "held_out", "n_tokens")} | {
            "n_known": sums[0], "base_score": sums[1], "inside": sums[2], "line": lines,
        }

    answers = uses.select("block", "slot", "word").join(vocabulary, "word").select("block", "slot", "n", "class")
    schema = f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double"
    payload = blocks.select("block", "doc_id", "held_out", "seat", "n_tokens", "tokens", "lengths")
    looked = with_answers(payload, answers, look_at, f"{schema}, inside double, line binary").checkpoint()
    # A text begins after the end of another one.
    ends = [r[0] for r in vocabulary.where(F.col("word") == F.lit(END)).select("class").collect()]
    end = ends[0] if ends else classes

    def steps(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Both classes of every transition as one number, and where each text starts."""
        line = np.frombuffer(b"".join(batch.column("line").to_pylist()), np.uint8).astype(np.int64)
        starts = np.concatenate([[0], batch.column("n_tokens").to_numpy().cumsum()[:-1]])
        before = np.concatenate([[end], line[:-1]])
        before[starts] = end
        return before * (classes + 1) + line, starts

    def count_steps(batch: pa.RecordBatch) -> dict:
        cells = np.bincount(steps(batch)[0])
        return {"cell": np.flatnonzero(cells), "n": cells[cells > 0]}

    learned = looked.where("not held_out").select("line", "n_tokens")
    matrix = _matrix(_map(learned, count_steps, "cell int, n long"), classes + 1)[:-1, :-1]
    logs = transitions(matrix, totals, types).ravel() if train_tokens else np.zeros((classes + 1) ** 2)

    def finish(batch: pa.RecordBatch) -> dict:
        cells, starts = steps(batch)
        n = batch.column("n_tokens").to_numpy()
        score = np.add.reduceat(logs[cells], starts) + batch.column("inside").to_numpy()
        made = {c: batch.column(c) for c in ("doc_id", "held_out", "n_tokens", "n_known", "base_score")}
        return made | {"train_tokens": np.full(len(n), train_tokens), "score": score, "perplexity": 10 ** (-score / n)}

    return _map(looked, finish, f"{schema}, train_tokens long, score double, perplexity double").select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"
    )
