"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut a text into tokens; wherever a token of each ends at the same place, the text is
cut into groups, and every token of one side is linked to every token of the other in its group. How
many documents of the corpus link a pair of ids tells which id of one vocabulary stands for which of
the other.

Places are bytes: every token is decoded to its own bytes, and their running length says where it
ends. That holds inside a character too, which byte-fallback pieces or parts of a byte-level token
may cut.

The table of pair counts grows with the corpus, so it is looked up block by block of documents.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .blocks import in_blocks, pack, unpack, with_answers

#: How byte-level tokenizers cut a text before they merge bytes: endings, words, numbers, signs, spaces.
CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: From this many links on, a group is counted by its different ids instead of link by link.
WIDE = 4096


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Tokenizers:
    """A byte-level tokenizer (side A) and a piece tokenizer with byte fallback (side B)."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        # Spark runs as many tasks as there are cores; threads of their own would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        letters = byte_alphabet()
        ids = range(self.a.get_vocab_size())
        self.a_bytes = [bytes(letters.get(c, 63) for c in self.a.id_to_token(i) or "") for i in ids]
        self.b_bytes = [self._piece(i) for i in range(self.b.get_piece_size())]
        # Where ids are numbered in the order of merges, a second library finds the same ids in a third
        # of the time.
        self.ranked = None
        if self._merges_in_order(byte_level):
            special = {i for i, t in self.a.get_added_tokens_decoder().items() if t.special}
            ranks = {t: i for i, t in enumerate(self.a_bytes) if i not in special}
            self.ranked = tiktoken.Encoding("ranked", pat_str=CUTS, mergeable_ranks=ranks, special_tokens={})
        self.a_length = np.fromiter(map(len, self.a_bytes), np.int64)
        self.b_length = np.fromiter(map(len, self.b_bytes), np.int64)
        self.a_count, self.b_count = len(self.a_bytes), len(self.b_bytes)
        # Each id as text, followed by a comma or by the end of its side.
        self.written = [
            f"{i}{end}".encode()
            for count, ends in ((self.a_count, ",|"), (self.b_count, ",;"))
            for end in ends
            for i in range(count)
        ]

    def _merges_in_order(self, byte_level: str) -> bool:
        with open(byte_level, encoding="utf-8") as f:
            file = json.load(f)
        cuts = file["pre_tokenizer"] or {}
        if file["normalizer"] or cuts.get("type") != "ByteLevel" or not cuts.get("use_regex", True):
            return False
        pairs = (m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"])
        made = [file["model"]["vocab"].get("".join(pair)) for pair in pairs]
        return made == list(range(256, 256 + len(made)))

    def _a_ids(self, text: str) -> np.ndarray:
        if self.ranked:
            try:
                return self.ranked.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
            except ValueError:  # its expression engine gives up on very long runs of spaces
                pass
        return np.array(self.a.encode(text, add_special_tokens=False).ids, np.int64)

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """Ids of both sides' tokens per text; None where their bytes are not those of the text."""
        spaced = [" " + t for t in texts]
        found = []
        b_side = self.b.encode(texts, num_threads=1, return_type="numpy")
        for text, b in zip(spaced, b_side, strict=True):
            a, raw = self._a_ids(text), text.encode()
            same = b"".join(map(self.a_bytes.__getitem__, a.tolist())) == raw
            same = same and b"".join(map(self.b_bytes.__getitem__, b.tolist())) == raw
            found.append((a, b.astype(np.int64)) if same and len(b) else None)
        return found

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[int, str, np.ndarray, np.ndarray]:
        """Number of groups, their digest, and the linked id pairs with how often they are linked."""
        a_ends, b_ends = self.a_length[a].cumsum(), self.b_length[b].cumsum()
        # One past the last token of every group, for both sides.
        ended = np.zeros((2, a_ends[-1] + 1), bool)
        ended[0, a_ends] = ended[1, b_ends] = True
        a_last, b_last = ended[1, a_ends], ended[0, b_ends]
        a_cut, b_cut = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        a_size, b_size = np.diff(a_cut, prepend=0), np.diff(b_cut, prepend=0)

        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(b_cut - b_size, a_size)] = a + self.a_count * a_last
        order[np.arange(len(b)) + np.repeat(a_cut, b_size)] = b + 2 * self.a_count + self.b_count * b_last
        written = b"".join(map(self.written.__getitem__, order.tolist()))[:-1]

        wide = np.flatnonzero(a_size * b_size >= WIDE)
        partners = np.repeat(np.where(a_size * b_size < WIDE, b_size, 0), a_size)
        first = np.repeat(np.repeat(b_cut - b_size, a_size) - (partners.cumsum() - partners), partners)
        pairs = [np.repeat(a, partners) * self.b_count + b[first + np.arange(len(first))]]
        times = [np.ones(len(first), np.int64)]
        for g in wide:
            a_ids, a_times = np.unique(a[a_cut[g] - a_size[g] : a_cut[g]], return_counts=True)
            b_ids, b_times = np.unique(b[b_cut[g] - b_size[g] : b_cut[g]], return_counts=True)
            pairs.append((a_ids[:, None] * self.b_count + b_ids).ravel())
            times.append((a_times[:, None] * b_times).ravel())
        return len(a_cut), hashlib.sha256(written).hexdigest(), np.concatenate(pairs), np.concatenate(times)


@cache
def _tokenizers(byte_level: str, pieces: str) -> Tokenizers:
    return Tokenizers(byte_level, pieces)


BLOCK = (
    "doc_id {}, seat int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs array<long>, documents array<int>, seats binary, times binary"
)


def encode_block(batches: list[pa.RecordBatch], byte_level: str, pieces: str) -> dict:
    """One row per document; the first also holds the block's different id pairs and their uses."""
    tokenizers = _tokenizers(byte_level, pieces)
    rows, pairs, times, seats = [], [], [], []
    for batch in batches:
        raw = [t or b"" for t in batch.column("text").to_pylist()]
        for ids in tokenizers.encode([t.decode(errors="replace") for t in raw]):
            if ids is None:
                rows.append((0, 0, 0, 0, ""))
                continue
            count, digest, linked, often = tokenizers.align(*ids)
            seats.append(np.full(len(linked), len(rows)))
            pairs.append(linked)
            times.append(often)
            rows.append((len(ids[0]), len(ids[1]), count, int(often.sum()), digest))
    made = dict(zip(("n_a", "n_b", "n_groups", "n_links", "groups_sha256"), zip(*rows, strict=True), strict=True))
    made["doc_id"] = pa.chunked_array([b.column("doc_id") for b in batches]).combine_chunks()
    made["seat"] = np.arange(len(rows), dtype=np.int32)
    if not pairs:
        return made | dict.fromkeys(("pairs", "documents", "seats", "times"), ())
    # Uses of a pair by one document are added up; what is left is sorted by pair, then document.
    key = np.concatenate(pairs) * len(rows) + np.concatenate(seats)
    order = key.argsort()
    key = key[order]
    starts = np.flatnonzero(np.diff(key, prepend=-1))
    often = np.add.reduceat(np.concatenate(times)[order], starts)
    pair, seat = np.divmod(key[starts], len(rows))
    new = np.flatnonzero(np.diff(pair, prepend=-1))
    made |= {"pairs": [pair[new]], "documents": [np.diff(new, append=len(pair)).astype(np.int32)]}
    return made | {"seats": [pack(seat)], "times": [pack(often)]}


def count_links(rows: pa.Table, found: pa.Table) -> dict:
    """Sums over the links of each document, from the counts of the block's id pairs."""
    n_best = count_sum = np.zeros(rows.num_rows, np.int64)
    if found.num_rows:
        head = rows.filter(rows["seats"].is_valid()).slice(0, 1).to_pydict()
        uses, seats, times = np.array(head["documents"][0]), unpack(head["seats"][0]), unpack(head["times"][0])
        slots = found["slot"].to_numpy()
        count, best = np.zeros((2, len(uses)), np.int64)
        count[slots], best[slots] = found["count"].to_numpy(), found["best"].to_numpy()
        seat = rows["seat"].to_numpy()
        count_sum = np.bincount(seats, np.repeat(count, uses) * times, rows.num_rows).astype(np.int64)[seat]
        n_best = np.bincount(seats, np.repeat(best, uses) * times, rows.num_rows).astype(np.int64)[seat]
    same = ("doc_id", "n_a", "n_b", "n_groups", "n_links")
    made = {c: rows[c] for c in same} | {"n_best": n_best, "count_sum": count_sum}
    return made | {"groups_sha256": rows["groups_sha256"]}


def _pair_counts(blocks: DataFrame, b_count: int) -> tuple[DataFrame, DataFrame]:
    """Uses ``block, slot, pair`` of id pairs, and per pair its document count and whether it is best."""
    asked = blocks.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "documents")))
    asked = asked.select("block", F.col("pos").alias("slot"), F.col("col.pairs").alias("pair"), "col.documents")
    counts = asked.groupBy("pair").agg(F.sum("documents").alias("count"))
    side = F.floor(F.col("pair") / b_count).alias("a")
    # One row per id of a vocabulary: small enough to send to every task.
    top = F.broadcast(counts.groupBy(side).agg(F.max("count").alias("top")))
    counts = counts.withColumn("a", side).join(top, "a")
    return asked, counts.select("pair", "a", "count", (F.col("count") == F.col("top")).alias("best"))


def _blocks(spark: SparkSession, documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    checkpoint_dir(spark)
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    schema = BLOCK.format(documents.schema["doc_id"].dataType.simpleString())
    encode = partial(encode_block, byte_level=byte_level, pieces=pieces)
    return in_blocks(texts, encode, schema, bound=1 << 21).checkpoint()


def align_documents(spark: SparkSession, documents: DataFrame, *, byte_level: str, pieces: str) -> DataFrame:
    """How the two tokenizers cut each document, and how usual its links are in the corpus.

    ``byte_level`` and ``pieces`` are the paths of the two vocabulary files, readable on every executor.
    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for every row:
    tokens of both sides, groups, links, links whose id pair is the most widespread one of its A id,
    the sum over links of the number of documents that link the pair, and a digest of the groups
    written as ``a1,a2|b1;a3|b2,b3``. Repeated rows are documents of their own. A NULL or empty text,
    or one whose tokens do not decode to it, has no tokens: zeros and an empty digest.
    """
    blocks = _blocks(spark, documents, byte_level, pieces)
    asked, counts = _pair_counts(blocks, _tokenizers(byte_level, pieces).b_count)
    answers = asked.join(counts, "pair").select("block", "slot", "count", F.col("best").cast("long").alias("best"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"
    return with_answers(blocks.drop("pairs"), answers, count_links, f"{schema}, groups_sha256 string")


def id_pairs(spark: SparkSession, documents: DataFrame, *, byte_level: str, pieces: str) -> DataFrame:
    """``a, b, documents, best``: linked ids of both vocabularies and how many documents link them.

    ``best`` marks the most widespread partners of an A id, ties included: a map from one vocabulary
    to the other. An empty table gives an empty map.
    """
    b_count = _tokenizers(byte_level, pieces).b_count
    _, counts = _pair_counts(_blocks(spark, documents, byte_level, pieces), b_count)
    return counts.select("a", (F.col("pair") % b_count).alias("b"), F.col("count").alias("documents"), "best")
