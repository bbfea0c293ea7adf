"""Passages of benchmark items in training documents, found by winnowing.

Of every five consecutive runs of five words, a text keeps the one with the
lowest hash as a fingerprint: an item for the five runs that begin at each of
its words, a document for those that begin at every fifth. Thirteen words in a
row that both have contain such a group of the document, and the item has the
same group, so they keep the same fingerprint at the same place; yet of a
document only a fifth of the runs are compared. Each match is extended to both
sides and counts if thirteen words agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.llm.sizes import BROADCAST_ROWS
from hedonic.llm.words import let, run_hashes, up_to, words_of

WINDOW = 13
RUN = 5
GROUP = 5  # runs of which one is kept; a document's groups begin GROUP runs apart
_REACH = WINDOW - RUN  # words to either side of a run that a window with it can hold

assert GROUP - 1 + GROUP + RUN - 1 == WINDOW


def _fingerprints(words: Column, apart: int) -> Column:
    """Array of (run, at, before, near) for groups of runs that begin ``apart`` words from each other.

    ``run`` is the hash of a kept run and ``at`` its place; ``near`` are the
    words around it, of which ``before`` precede it.
    """
    def lowest(words: Column, runs: Column) -> Column:
        """Places of the kept runs. Half of a number is a hash, half the place: the first of equals wins."""
        groups = F.floor((F.size(words) - (RUN - 1) - GROUP) / apart).cast("int") + 1
        return F.array_distinct(F.transform(up_to(groups), lambda i: F.least(
            *(F.get(runs, i * apart + step) for step in range(GROUP))).bitwiseAND(F.lit((1 << 32) - 1)).cast("int")))

    def one(words: Column, at: Column) -> Column:
        before = F.least(at, F.lit(_REACH))
        return F.struct(F.xxhash64(F.slice(words, at + 1, RUN)).alias("run"), at.alias("at"), before.alias("before"),
                        F.slice(words, at - before + 1, before + RUN + _REACH).alias("near"))

    def placed(runs: Column) -> Column:
        return F.transform(runs, lambda run, i: run.bitwiseAND(F.lit(-1 << 32)).bitwiseOR(i.cast("long")))

    return let(words, lambda w: F.transform(
        let(placed(run_hashes(w, RUN)), lambda runs: lowest(w, runs)), lambda at: one(w, at)))


def _agreeing(ours: Column, theirs: Column, our_at: Column, their_at: Column, step: int) -> Column:
    """How many words agree one after the other from the given places on, ``_REACH`` at most."""
    same = F.transform(F.sequence(F.lit(0), F.lit(_REACH - 1)), lambda i: F.coalesce(
        (our_at + i * step >= 0) & (their_at + i * step >= 0)
        & (F.get(ours, our_at + i * step) == F.get(theirs, their_at + i * step)), F.lit(False)))
    return let(F.array_position(same, F.lit(False)).cast("int"),
               lambda first: F.when(first == 0, _REACH).otherwise(first - 1))


def _whole_runs(words: Column, size: int) -> Column:
    """The hash of every array of ``size`` consecutive words."""
    return let(words, lambda w: F.transform(
        up_to(F.size(w) - (size - 1)), lambda i: F.xxhash64(F.slice(w, i + 1, size))))


def text_digest(text: Column) -> Column:
    """Tells rows of one key apart by their texts."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                      item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key``, ``digest``, ``n_words``, ``n_hit``, ``items`` and ``spans``.

    A document's word is hit if it lies in thirteen consecutive words that an
    item has too, or, for items of fewer words, in an occurrence of the whole
    item. ``items`` are the distinct ids of the items with such occurrences (an
    item without an id still hits words), ``spans`` the first and last
    places of words that agree, which may overlap; ``digest`` is ``text_digest``
    of the text. Null and empty texts have no words and no hits. Repeated rows
    are reported as often as they occur, and other columns are ignored.

    The items' fingerprints go to every task if there are at most
    ``BROADCAST_ROWS``; beyond that both sides are shuffled by fingerprint.
    """
    items = benchmark.select(F.col(item).alias("item"), words_of(F.col(item_text)).alias("words"))
    prints = (items.filter(F.size("words") >= WINDOW)
              .select("item", F.explode(_fingerprints(F.col("words"), 1)).alias("theirs"))
              .select("item", F.col("theirs.run").alias("run"), "theirs").checkpoint())
    rows = (docs.select(F.col(key).alias("key"), text_digest(F.col(text)).alias("digest"),
                        words_of(F.col(text)).alias("words"))
            .withColumn("n_words", F.size("words")))

    # One more element stands for the document itself, so that those without a match stay.
    itself = F.struct(F.col("digest").alias("run"), F.lit(None).cast("int").alias("at"),
                      F.lit(None).cast("int").alias("before"), F.array().cast("array<string>").alias("near"))
    exploded = (rows.select("key", "digest", "n_words",
                            F.explode(F.concat(F.array(itself), _fingerprints(F.col("words"), GROUP))).alias("ours"))
                .withColumn("run", F.col("ours.run")))
    few = prints.count() <= BROADCAST_ROWS
    matched = (exploded.join(F.broadcast(prints) if few else prints.hint("merge"), "run", "left")
               .filter("ours.at is null or theirs is not null"))
    ours, theirs = F.col("ours"), F.col("theirs")
    left = _agreeing(ours["near"], theirs["near"], ours["before"] - 1, theirs["before"] - 1, -1)
    right = _agreeing(ours["near"], theirs["near"], ours["before"] + RUN, theirs["before"] + RUN, 1)
    found = (matched.withColumns({"left": left, "right": right})
             .withColumn("hit", ours["at"].isNotNull() & (F.col("left") + F.col("right") + RUN >= WINDOW))
             .filter("ours.at is null or hit")
             .select("key", "digest", "n_words", F.col("ours.at").isNull().cast("long").alias("copies"),
                     F.when(F.col("hit"), F.col("item")).alias("item"),
                     F.when(F.col("hit"), F.struct((ours["at"] - F.col("left")).alias("first"),
                                                   (ours["at"] + RUN - 1 + F.col("right")).alias("last")))
                     .alias("span")))

    short = items.filter(F.size("words").between(1, WINDOW - 1))
    for (size,) in short.select(F.size("words")).distinct().collect():  # twelve sizes at most
        whole = short.filter(F.size("words") == size).select("item", F.xxhash64("words").alias("run"))
        every = rows.select("key", "digest", "n_words",
                            F.posexplode(_whole_runs(F.col("words"), size)).alias("at", "run"))
        few = whole.count() <= BROADCAST_ROWS
        found = found.unionByName(
            every.join(F.broadcast(whole) if few else whole.hint("merge"), "run")
            .select("key", "digest", "n_words", F.lit(0).cast("long").alias("copies"), "item",
                    F.struct(F.col("at").alias("first"), (F.col("at") + size - 1).alias("last")).alias("span")))

    hit_words = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"]))))
    return (found.groupBy("key", "digest", "n_words")
            .agg(F.sum("copies").cast("int").alias("copies"), F.collect_set("item").alias("items"),
                 F.collect_set("span").alias("spans"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(F.col("key").alias(key), "digest", F.col("n_words").cast("long").alias("n_words"),
                    F.size(hit_words).cast("long").alias("n_hit"), "items", "spans"))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words are a benchmark's."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
