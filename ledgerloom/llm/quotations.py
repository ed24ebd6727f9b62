"""Chat conversations from messages that quote each other.

Messages are read like mail: ``>`` in front of a line quotes it, ``> >`` quotes a quotation. The
outermost quoted passages that somebody wrote are normalised and hashed, and joined to the passages
that earlier messages wrote themselves; the message with most of them is the one replied to. Replies are then followed to
the first message of their thread, and every message is returned without quotations, at its depth
in the thread.

Passages that many messages wrote are not joined message by message: messages with the same set of
them are one candidate, of which the latest before each reply is found in sorted order. Threads are
followed by doubling pointers, without gathering any of them.
"""

from __future__ import annotations

import re

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.graph import forest_nodes, walk_to_roots
from ..session import checkpoint_dir
from .rows import replace_column

_QUOTE = re.compile(r"(?:[ \t]*>)+[ \t]?")
_WORD = re.compile(r"\w+")
#: Passages with more writers than this are compared by sets.
COMMON = 16


def quote_levels(text: str) -> list[tuple[int, str]]:
    """Passages of a message with their quote level: lines of one level up to a blank line."""
    passages: list[tuple[int, list[str]]] = []
    fresh = True
    for line in text.split("\n"):
        mark = _QUOTE.match(line)
        level = mark[0].count(">") if mark else 0
        line = line[mark.end() :] if mark else line
        if not line.strip():
            fresh = True
        elif fresh or passages[-1][0] != level:
            passages.append((level, [line]))
            fresh = False
        else:
            passages[-1][1].append(line)
    return [(level, "\n".join(lines)) for level, lines in passages]


def passage_hash(passage: str) -> int | None:
    """Hash of a passage's words in lower case; None if it has none."""
    words = _WORD.findall(passage.casefold())
    return xxhash.xxh64_intdigest(" ".join(words)) - 2**63 if words else None


def read_message(text: str | None) -> tuple[str | None, list[int], list[int]]:
    """Own text, hashes of own passages and hashes of passages quoted at the first level."""
    if text is None:
        return None, [], []
    passages = quote_levels(text)
    own = [p for level, p in passages if level == 0]
    hashes = [[h for lv, p in passages if lv == k and (h := passage_hash(p)) is not None] for k in (0, 1)]
    quoted = any(level for level, _ in passages)
    return ("\n\n".join(own) if quoted else text), hashes[0], hashes[1]


def deeper_quotes(text: str | None) -> list[list[int]]:
    """Hashes of the passages quoted at the second level, the third, and so on."""
    levels: dict[int, list[int]] = {}
    for level, passage in quote_levels(text or ""):
        if level > 1 and (h := passage_hash(passage)) is not None:
            levels.setdefault(level, []).append(h)
    return [levels[level] for level in sorted(levels)]


def _before(source: str) -> Column:
    conv, turn = F.col(f"{source}.conv_id"), F.col(f"{source}.turn")
    return (conv < F.col("conv_id")) | ((conv == F.col("conv_id")) & (turn < F.col("turn")))


def _latest_before(rows: DataFrame) -> DataFrame:
    """``rows`` without a ``source``, each with the last one of its ``kind`` at an earlier place.

    Rows are dealt by ranges of places, so a kind with very many rows is spread over many tasks.
    """
    dealt = (
        rows.repartitionByRange("kind", "conv_id", "turn").withColumn("part", F.spark_partition_id()).checkpoint()
    )
    place = Window.partitionBy("kind", "part").orderBy("conv_id", "turn", F.col("source").isNotNull())
    earlier = Window.partitionBy("kind").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("kind", "part").agg(F.max("source").alias("last"))
    parts = parts.select("kind", "part", F.max("last").over(earlier).alias("carried"))
    near = F.last("source", ignorenulls=True).over(place.rowsBetween(Window.unboundedPreceding, 0))
    found = dealt.withColumn("near", near).where("source is null").join(parts, ["kind", "part"])
    return found.withColumn("source", F.coalesce("near", "carried")).where("source is not null")


def sets_with_all(asked: DataFrame, kinds: DataFrame) -> DataFrame:
    """``kind, part``: sets of passages that hold all of an asked set of two or more.

    ``by_use`` lists the passages of ``often`` from the least written one on; ``kinds`` has a row per set and passage.
    """
    return (
        asked.where("size(often) > 1")
        .select("often", F.col("by_use")[0].alias("h"))
        .join(kinds, "h")
        .where(F.size(F.array_except("often", "kind")) == 0)
        .select("kind", F.col("often").alias("part"))
    )


def _by_common(readers: DataFrame, sets: DataFrame) -> DataFrame:
    """``id, best``: per reader the earlier message that shares most of the passages in ``often``.

    A set of passages is looked up by its least written one, which every set that holds all of them has,
    so a line that everybody writes does not bring all sets together. Where no earlier message wrote all,
    one that shares two or more has one of them beside the most written; a single shared one needs no sets.
    """
    uses = sets.select(F.explode("kind").alias("h")).groupBy("h").agg(F.count(F.lit(1)).alias("uses"))
    asked = (
        readers.select("often").distinct().select("often", F.explode("often").alias("h"))
        .join(uses, "h")
        .groupBy("often")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("uses", "h"))), lambda p: p["h"]).alias("by_use"))
        .checkpoint()
    )
    kinds = sets.select("kind").distinct().select("kind", F.explode("kind").alias("h")).checkpoint()

    def latest(asking: DataFrame, shared: DataFrame) -> DataFrame:
        """The last writer before each reader; ``shared`` names the passages both have, per ``kind``."""
        writers = sets.join(shared.select("kind", "part").distinct(), "kind").select(
            F.col("part").alias("kind"), "source.conv_id", "source.turn", "source",
            F.lit(None).cast("string").alias("id"),
        )
        wanting = asking.select(
            F.col("part").alias("kind"), "conv_id", "turn", F.lit(None).cast(sets.schema["source"].dataType), "id"
        )
        found = _latest_before(wanting.union(writers).toDF("kind", "conv_id", "turn", "source", "id"))
        return found.select("id", F.struct(F.size("kind").cast("long").alias("n"), "source").alias("best"))

    whole = sets_with_all(asked, kinds)
    full = latest(readers.where("size(often) > 1").withColumn("part", F.col("often")), whole).checkpoint()
    rest = readers.join(full, "id", "left_anti").checkpoint()
    single = latest(
        rest.select("*", F.explode("often").alias("h")).withColumn("part", F.array("h")),
        kinds.select("kind", F.array("h").alias("part")),
    )
    some = (
        rest.where("size(often) > 2").select("often").distinct().join(asked, "often")
        .select("often", F.explode(F.slice("by_use", 1, F.size("by_use") - 1)).alias("h"))
        .join(kinds, "h")
        .select("often", "kind", F.sort_array(F.array_intersect("often", "kind")).alias("part"))
        .where("size(part) > 1")
        .distinct()
        .checkpoint()
    )
    several = latest(rest.join(some.select("often", "part").distinct(), "often"), some)
    return full.union(single).union(several).groupBy("id").agg(F.max("best").alias("best"))


def quoted_messages(parsed: DataFrame) -> DataFrame:
    """``id, quoted_id``: the earlier message that wrote most of the passages a message quotes."""
    wrote = parsed.where("conv_id is not null and turn is not null").select(
        F.explode(F.array_distinct("own")).alias("h"), F.struct("conv_id", "turn", "id").alias("source")
    )
    passages = wrote.groupBy("h").agg(F.min("source").alias("first"), (F.count(F.lit(1)) > COMMON).alias("common"))
    passages = passages.checkpoint()
    levels = F.concat(F.array("quoted"), F.col("deeper"))
    wanted = (
        parsed.select("id", "conv_id", "turn", F.posexplode(levels).alias("level", "hashes"))
        .select("id", "conv_id", "turn", "level", F.explode(F.array_distinct("hashes")).alias("h"))
        .join(passages, "h")
        .where(_before("first"))
        .groupBy("id", "conv_id", "turn", "level")
        .agg(
            F.collect_list(F.when(~F.col("common"), F.col("h"))).alias("rare"),
            F.sort_array(F.collect_list(F.when(F.col("common"), F.col("h")))).alias("often"),
        )
        .groupBy("id", "conv_id", "turn")
        .agg(F.min_by(F.struct("rare", "often"), "level").alias("q"))
        .select("id", "conv_id", "turn", "q.*")
        .checkpoint()
    )
    # The common passages of every message that wrote some.
    sets = (
        wrote.join(passages.where("common").select("h"), "h")
        .groupBy("source")
        .agg(F.sort_array(F.collect_list("h")).alias("kind"))
        .checkpoint()
    )
    by_rare = (
        wanted.select("id", "conv_id", "turn", "often", F.explode("rare").alias("h"))
        .join(wrote.join(passages.where("not common").select("h"), "h"), "h")
        .where(_before("source"))
        .groupBy("id", "often", "source")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(sets, "source", "left")
        .withColumn("both", F.when(F.col("kind").isNull(), 0).otherwise(F.size(F.array_intersect("often", "kind"))))
        .withColumn("n", F.col("n") + F.col("both"))
        .groupBy("id")
        .agg(F.max(F.struct("n", "source")).alias("best"))
        .checkpoint()
    )
    # Common passages alone can only win where nothing else matches more than all of them.
    left = wanted.join(by_rare, "id", "left").where("size(often) > 0 and coalesce(best.n, 0) <= size(often)")
    by_common = _by_common(left.select("id", "conv_id", "turn", "often").checkpoint(), sets)
    best = by_rare.union(by_common).groupBy("id").agg(F.max("best").alias("best"))
    return best.select("id", F.col("best.source.id").alias("quoted_id"))


def reply_threads(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """``thread_id, depth, conv_id, turn, role, text, reply_to`` for every different message.

    A message replies to the earlier one that wrote most of the passages it quotes, of several to the
    latest; messages of a smaller ``conv_id`` are earlier than its own conversation. Deeper quotations
    count if no passage of the first level was written before. Without a quotation that
    leads anywhere it replies to the turn before its own. ``thread_id`` and ``reply_to`` are keys of
    the form ``conv_id:turn:hash``; sorted by thread and depth, every message follows the one it
    answers. Repeated rows count once. Messages without conversation or turn start a thread unless
    they quote; a NULL text stays NULL. An empty table gives an empty result.
    """
    checkpoint_dir(spark)
    key = F.concat_ws(
        ":",
        F.coalesce(F.col("conv_id").cast("string"), F.lit("-")),
        F.coalesce(F.col("turn").cast("string"), F.lit("-")),
        F.hex(F.xxhash64("role", F.col("text").isNull(), "text")),
    )
    rows = messages.select("conv_id", "turn", "role", "text").distinct().withColumn("id", key)
    parsed = replace_column(
        rows.select("*", F.col("text").alias("raw")).drop("text"), "raw",
        lambda t: (*read_message(t), deeper_quotes(t)),
        "text string, own array<bigint>, quoted array<bigint>, deeper array<array<bigint>>",
    ).checkpoint()
    before = parsed.groupBy("conv_id", (F.col("turn") + 1).alias("turn")).agg(F.min("id").alias("before_id"))
    edges = (
        parsed.select("id", "conv_id", "turn")
        .join(quoted_messages(parsed), "id", "left")
        .join(before, ["conv_id", "turn"], "left")
        .select("id", F.coalesce("quoted_id", "before_id").alias("parent"))
    )
    walked = walk_to_roots(spark, forest_nodes(edges))
    return parsed.join(walked.select("id", "parent", "root_id", "depth"), "id").select(
        F.col("root_id").alias("thread_id"), "depth", "conv_id", "turn", "role", "text",
        F.col("parent").alias("reply_to"),
    )
