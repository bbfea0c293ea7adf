"""Periodic runs: stretches of a text in which the same words come round again and again.

A run has period q if words q apart are the same. By the runs theorem, each run
holds a period that is the longest Lyndon word at its place, under some order of the
words or its reverse. The first phase of Baier's suffix sorting, which groups suffixes
by these Lyndon words, gives their lengths under both orders; each word is then
extended to both sides as far as the text keeps its period.

Runs of at least four periods and six words repeat each of their words within some
sequence of five. Words outside repeated sequences are left out before the sorting.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.llm.text import Words, hash_ngrams, raw_text, row_blocks, seeded

MIN_PERIODS = 4
MIN_WORDS = 6
REPEATED = 5
WIDEST = 12  # the widest windows compared at once have 2**12 words
BLOCK_BYTES = 4 << 20
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


def lyndon_lengths(ranks: Sequence[int]) -> list[int]:
    """Length of the longest Lyndon word that begins at each place of a sequence.

    ``ranks`` holds numbers from 1 on and leaves none out. Places are grouped by the
    part of their Lyndon word that is known. From the highest group down, each place
    gives its word to the nearest place before it in a lower group, whose word it
    continues. Places of one group that get the same number of words form a new group
    just above their old one.
    """
    group = [0, *ranks]  # places count from 1, and no group or place has number 0
    most = max(group)
    members: list = [[] for _ in range(most + 1)]
    for place in range(1, len(group)):
        members[group[place]].append(place)
    size = [1] * (most + 1)
    above, below = [*range(1, most + 1), 0], [most, *range(most)]
    before, after = list(range(-1, len(group))), list(range(1, len(group) + 2))
    current = most
    while current:
        given: dict[int, int] = {}
        for place in members[current]:
            if group[place] == current:  # places move up from groups that list them
                left, right = before[place], after[place]
                after[left], before[right] = right, left
                given[left] = given.get(left, 0) + 1
        members[current] = None
        given.pop(0, None)
        moved: dict[tuple[int, int], list[int]] = {}
        for place, times in given.items():
            moved.setdefault((times, group[place]), []).append(place)
        for times, old in sorted(moved, reverse=True):
            new, over = len(size), above[old]
            size.append(size[old] + times * size[current])
            members.append(moved[times, old])
            above.append(over)
            below.append(old)
            above[old] = below[over] = new
            for place in members[new]:
                group[place] = new
        current = below[current]
    return [size[g] for g in group[1:]]


def _windows(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Numbers for the windows of 1, 2, 4, ... words from each place; equal windows have equal numbers."""
    found = [words]
    while 2 << len(found) <= longest and len(found) <= WIDEST:
        width, last = 1 << len(found) - 1, found[-1].astype(np.int64)
        found.append(np.unique(last[:-width] << 32 | last[width:], return_inverse=True)[1].astype(np.int32))
    return found


def _agreeing(windows: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words agree from places ``a`` and ``b > a`` on, or before them."""
    length = np.zeros(len(a), np.int64)
    for level in reversed(range(len(windows))):
        names, width = windows[level], 1 << level
        live = np.arange(len(a))
        while len(live):
            shift = -length[live] - width if back else length[live]
            left, right = a[live] + shift, b[live] + shift
            inside = (left >= 0) & (right < len(names))
            live, left, right = live[inside], left[inside], right[inside]
            live = live[names[left] == names[right]]
            length[live] += width
            if level < len(windows) - 1:
                break
    return length


def _repeated_stretches(words: Words) -> np.ndarray:
    """Start and end of each stretch of words in sequences that their text repeats."""
    grams = hash_ngrams(words, tuple(range(REPEATED)))
    keys = seeded(grams.hashes ^ seeded(grams.rows().astype(np.uint64), 1), 2)
    order = np.argsort(keys, kind="stable")
    equal = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True
    at = np.flatnonzero(again)
    row = grams.rows()[at]
    at = at - grams.bounds[row] + words.bounds[row]
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + REPEATED, -1)
    inside = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
    edge = inside[1:] != inside[:-1]
    edge[words.bounds] |= inside[1:][words.bounds] & inside[:-1][words.bounds]
    both = inside[1:] & inside[:-1] & edge  # one text's stretch ends where the next text's begins
    ends = np.flatnonzero(edge)
    return np.sort(np.concatenate([ends, np.flatnonzero(both)])).reshape(-1, 2)


def find_runs(words: np.ndarray, bounds: np.ndarray, min_periods: int = MIN_PERIODS,
              min_words: int = MIN_WORDS) -> np.ndarray:
    """Start, length and period of every run, in this order, in texts of numbered words.

    Text i is ``words[bounds[i]:bounds[i + 1]]``; starts count through all texts.
    ``min_periods`` and ``min_words`` are at least those of this module.
    """
    stretches = _repeated_stretches(Words(words.astype(np.uint64), bounds))
    stretches = stretches[np.diff(stretches)[:, 0] >= min_words]
    if not len(stretches):
        return np.zeros((0, 3), np.int64)
    text, origin, place, period = [], [], [], []
    begin, apart = 0, int(words.max()) + 1
    for start, end in stretches.tolist():
        ranks = np.unique(words[start:end], return_inverse=True)[1]
        for order in (ranks + 1, ranks.max() - ranks + 1):
            period.append(np.array(lyndon_lengths(order.tolist()), np.int64))
            place.append(np.arange(begin, begin + end - start))
        text += [words[start:end], np.array([apart + len(text)], words.dtype)]  # a word of its own between stretches
        origin.append(np.arange(start, end + 1))
        begin += end - start + 1
    origin, place, period = map(np.concatenate, (origin, place, period))
    windows = _windows(np.concatenate(text).astype(np.int32), int(np.diff(stretches).max()))
    after = _agreeing(windows, place, place + period)
    # The first such word of a run has all but two of its periods behind it.
    likely = after >= (min_periods - 2) * period
    place, period, after = place[likely], period[likely], after[likely]
    ahead = _agreeing(windows, place, place + period, back=True)
    length = ahead + period + after
    runs = np.stack([origin[place - ahead], length, period], axis=1)
    runs = np.unique(runs[length >= np.maximum(min_words, min_periods * period)], axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between white space, and each text's bounds in them."""
    data, rows = raw_text(texts)
    inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    opens = rows[:-1][np.diff(rows) > 0]
    first[opens] = inside[opens]
    starts = np.flatnonzero(first)
    offsets = np.concatenate([[0], np.cumsum(inside)])[np.append(starts, len(data))]
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)),
                                        pa.py_buffer(data[inside].tobytes()))
    return words, np.searchsorted(starts, rows)


def _collapse(texts: pa.Array, min_periods: int, min_words: int) -> pa.Array:
    """The runs of each text, and its words without those that only repeat a period."""
    words, bounds = _split(texts)
    runs = np.zeros((0, 3), np.int64)
    if len(words):
        runs = find_runs(words.dictionary_encode().indices.to_numpy(), bounds, min_periods, min_words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    keep = np.cumsum(change)[:-1] == 0
    left = np.concatenate([[0], np.cumsum(keep)])[bounds]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(left.astype(np.int32), words.filter(pa.array(keep))), " ")
    row = np.searchsorted(bounds, runs[:, 0], "right") - 1
    found = pa.StructArray.from_arrays([pa.array(runs[:, 0] - bounds[row]), pa.array(runs[:, 1]),
                                        pa.array(runs[:, 2])], fields=list(_RUN))
    ends = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, found), collapsed],
                                      ["runs", "collapsed"])


def periodic_runs(docs: DataFrame, text: str = "text", min_periods: int = MIN_PERIODS,
                  min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``.

    Words stand between white space (ASCII blanks, tabs and line breaks). A run is a
    stretch of words of smallest period q that has at least ``min_periods * q`` and
    ``min_words`` words and goes on in neither direction. ``runs`` lists the
    ``start`` (a word's number from 0), ``length`` and ``period`` of each, by start and
    period. ``collapsed`` is the text's words, one blank apart, without those that a
    run holds after its first period.

    Runs may overlap. Null and empty texts have no runs and collapse to an empty text.
    Each row is judged alone, so repeated rows stay. A text is processed whole, which
    takes memory for each of its repeated words. Columns of ``docs`` with the names of the
    new ones are replaced. Smaller runs than this module's constants allow cannot be asked for.
    """
    if min_periods < MIN_PERIODS or min_words < MIN_WORDS:
        raise ValueError(f"runs of fewer than {MIN_PERIODS} periods or {MIN_WORDS} words are not looked for")

    def run(texts: pa.Array) -> pa.Array:
        parts = [_collapse(texts[block], min_periods, min_words) for block in row_blocks(texts, BLOCK_BYTES)]
        return pa.concat_arrays(parts) if parts else _collapse(texts, min_periods, min_words)
    found = docs.withColumn("_found", F.arrow_udf(run, _FOUND)(F.col(text).cast("string")))
    return (found.withColumn("runs", F.col("_found.runs")).withColumn("collapsed", F.col("_found.collapsed"))
            .drop("_found"))


def strongest_run(runs: Column) -> Column:
    """The run with most periods; of equal ones that which starts first. Null without runs."""
    def more(a: Column, b: Column) -> Column:
        return F.when(a.isNull() | (b["length"] * a["period"] > a["length"] * b["period"]), b).otherwise(a)
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    return F.reduce(runs, none, more)


def run_digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """One short row per text: number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in (
        "start", "length", "period"))), F.lit("\n")))
    best = found.withColumn("_best", strongest_run(F.col("runs")))
    return best.select(key, F.size("runs").cast("long").alias("n_runs"), "_best.start", "_best.length", "_best.period",
                       F.expr("_best.length * 1000 div _best.period").alias("exponent_milli"),
                       F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                       F.sha2("collapsed", 256).alias("collapsed_sha256"))
