"""Scores texts with a class-based bigram language model.

Exchange clustering assigns words to classes so that the class of a word says
as much as possible about the class of the next. The probability of a text is
then the product, over its words, of the transition between the classes and of
the word within its class, both smoothed.

Every word that occurs ``LEAST_COUNT`` times or more is a unit of clustering
by itself, so their number grows with the corpus. The rarer words are clustered
by their last two letters; within such an ending a word's own count decides.
All counts cover every training document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import held_out, stored, text_bytes

# The end of a text counts as a word; no word contains white space.
END = b"\n"
ENDING_LETTERS = 2
LEAST_COUNT = 50
CLASSES = 48
# The most frequent units are clustered first; the classes of their neighbours tell where the others belong.
FIRST_UNITS = 1_200
EXCHANGE_ROUNDS = 8
# After all units have joined, every other one may move in each of so many turns.
TURNS = 4
# Pairs that a task holds before it passes their counts on, and tokens for each block of counts.
COUNTED_PAIRS, BLOCK_TOKENS = 4_000_000, 1_000_000
# Every task holds the counts of the clustered words, and of others up to so many in all; those of the rest are joined.
HELD_WORDS = 100_000
# Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 300_000


def words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, and the end."""
    found = text.lower().split()
    found.append(END)
    return found


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs: ``word`` (binary) and ``count``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "count"])

        for rows in batches:
            for text in rows.column(0):
                counts.update(words(text.as_py()))
                if len(counts) > COUNTED_WORDS:
                    yield batch()
                    counts.clear()
        yield batch()

    return docs.select(text_bytes("text")).mapInArrow(counted, "word binary, count bigint").groupBy("word").agg(F.sum("count").alias("count"))


class Places(dict):
    """Where each word or ending stands in an array; -1 for those that are not held."""

    def __missing__(self, key: bytes) -> int:
        return -1

    def of(self, keys: Collection[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), np.int64, len(keys))


@dataclass
class WordTable:
    """What every task holds: words with their counts, and the units of clustered words and of endings.

    Clustered words have the first units, endings those after them. The last unit is for endings never seen.
    """

    place: Places
    counts: np.ndarray
    clustered: int  # the first words are clustered, and their units are their places
    ending: Places

    def __len__(self) -> int:
        return self.clustered + len(self.ending) + 1

    def units(self, tokens: list[bytes], places: np.ndarray | None = None) -> np.ndarray:
        """The unit of each word."""
        units = self.place.of(tokens) if places is None else places.copy()
        others = np.flatnonzero((units < 0) | (units >= self.clustered))
        endings = self.ending.of([tokens[i][-ENDING_LETTERS:] for i in others.tolist()])
        units[others] = np.where(endings < 0, len(self) - 1, self.clustered + endings)
        return units


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the counts of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def packed(block: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row with the counts of many pairs; keys are in order."""
    columns = [pa.compress(x.astype(np.int64).tobytes(), "zstd", asbytes=True) for x in (np.diff(keys, prepend=0), counts)]
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([len(keys)], pa.int64()), *(pa.array([c], pa.binary()) for c in columns)], ["block", "pairs", "keys", "counts"])


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for pairs, keys, counts in zip(*(batch.column(c) for c in ("pairs", "keys", "counts")), strict=True):
            keys, counts = (np.frombuffer(pa.decompress(x.as_buffer(), 8 * pairs.as_py(), "zstd"), np.int64) for x in (keys, counts))
            yield np.cumsum(keys), counts


@dataclass
class Neighbours:
    """How often units follow each other, in blocks that hold all neighbours of their units.

    A pair is counted at both of its units: as ``other`` at the first, and as
    ``units + other`` at the second. Units are dealt out to the blocks in turn.
    """

    units: int
    blocks: int
    rows: DataFrame | None = None

    def key(self, unit: np.ndarray, other: np.ndarray) -> np.ndarray:
        return (unit % self.blocks * -(-self.units // self.blocks) + unit // self.blocks) * (2 * self.units) + other

    def pair(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place, other = np.divmod(key, 2 * self.units)
        block, turn = np.divmod(place, -(-self.units // self.blocks))
        return turn * self.blocks + block, other


def count_neighbours(docs: DataFrame, table: WordTable, tokens: int) -> Neighbours:
    """Count all pairs of units in the texts; texts start after an end."""
    units = len(table)
    layout = Neighbours(units, min(units, tokens // BLOCK_TOKENS + 1))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []
        start, held = table.place[END], 0

        def blocks() -> Iterator[pa.RecordBatch]:
            # Each text ends with the unit that the next starts after.
            second = np.concatenate(found)
            first = np.append(start, second[:-1])
            keys, counts = np.unique(np.concatenate([layout.key(first, second), layout.key(second, units + first)]), return_counts=True)
            edges = np.searchsorted(keys, layout.key(np.arange(layout.blocks), np.int64(0)))
            for block, (a, z) in enumerate(zip(edges, [*edges[1:], len(keys)], strict=True)):
                if a < z:
                    yield packed(block, keys[a:z], counts[a:z])

        for batch in batches:
            for text in batch.column(0):
                found.append(table.units(words(text.as_py())))
                held += len(found[-1])
                if held > COUNTED_PAIRS:
                    yield from blocks()
                    found.clear()
                    held = 0
        if found:
            yield from blocks()

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(unpacked(batches))
        if parts:
            yield packed(0, *summed(*map(np.concatenate, zip(*parts, strict=True))))

    schema = "block bigint, pairs bigint, keys binary, counts binary"
    rows = docs.select(text_bytes("text")).mapInArrow(counted, schema).repartition(layout.blocks, "block").mapInArrow(merged, schema)
    return Neighbours(units, layout.blocks, stored(rows, "neighbours"))


def group_pairs(neighbours: Neighbours, group: np.ndarray, groups: int) -> np.ndarray:
    """How often each group of units follows each other one; units of group -1 are left out."""
    layout = Neighbours(neighbours.units, neighbours.blocks)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in unpacked(batches):
            unit, other = layout.pair(keys)
            follows = other < layout.units
            first, second, counts = group[unit[follows]], group[other[follows]], counts[follows]
            both = (first >= 0) & (second >= 0)
            cells, sums = summed(first[both] * groups + second[both], counts[both])
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums)], ["cell", "count"])

    found = neighbours.rows.mapInArrow(counted, "cell bigint, count bigint").groupBy("cell").agg(F.sum("count")).toPandas().to_numpy()
    matrix = np.zeros(groups * groups)
    matrix[found[:, 0].astype(np.int64)] = found[:, 1]
    return matrix.reshape(groups, groups)


def n_log_n(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1))


def best_class(pairs: np.ndarray, right: np.ndarray, left: np.ndarray, own: float) -> int:
    """The class that a unit outside all classes should join.

    ``right`` and ``left`` are how often each class follows and precedes it, ``own`` how often it follows itself.
    """
    # What each class would gain: its row and its column change, and the cell where they cross.
    after, before = np.flatnonzero(right), np.flatnonzero(left)
    rows = (n_log_n(pairs[:, after] + right[after]) - n_log_n(pairs[:, after])).sum(axis=1)
    columns = (n_log_n(pairs[before] + left[before, None]) - n_log_n(pairs[before])).sum(axis=0)
    cell = np.diag(pairs)
    cross = n_log_n(cell + right + left + own) - n_log_n(cell + right) - n_log_n(cell + left) + n_log_n(cell)
    first, second = pairs.sum(axis=1) + left, pairs.sum(axis=0) + right
    ends = n_log_n(first + right.sum() + own) - n_log_n(first) + n_log_n(second + left.sum() + own) - n_log_n(second)
    return int(np.argmax(rows + columns + cross - ends))


def exchange_clustering(follows: np.ndarray, classes: int = CLASSES, rounds: int = EXCHANGE_ROUNDS) -> np.ndarray:
    """Class of each unit: units move one by one to the class that raises the likelihood most, until none moves.

    The likelihood of the class bigrams is the sum of n log n over class pairs,
    less that over the classes as first and as second part.
    """

    units = len(follows)
    by_count = np.argsort(-follows.sum(axis=0), kind="stable")
    of = np.empty(units, np.int64)
    of[by_count] = np.arange(units) % classes
    member = np.eye(classes)[of]
    pairs = member.T @ follows @ member
    for _ in range(rounds):
        moved = False
        for unit in by_count:
            right, left, own = follows[unit] @ member, follows[:, unit] @ member, follows[unit, unit]
            old = of[unit]
            right[old] -= own
            left[old] -= own
            pairs[old] -= right
            pairs[:, old] -= left
            pairs[old, old] -= own
            new = best_class(pairs, right, left, own)
            pairs[new] += right
            pairs[:, new] += left
            pairs[new, new] += own
            member[unit, old], member[unit, new] = 0, 1
            of[unit] = new
            moved |= new != old
        if not moved:
            break
    return of


def move_units(neighbours: Neighbours, class_of: np.ndarray, pairs: np.ndarray, turn: int | None = None) -> np.ndarray:
    """Classes after each unit has gone to its best class while all others stay; with a turn, every other unit only."""
    layout = Neighbours(neighbours.units, neighbours.blocks)

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in unpacked(batches):
            unit, other = layout.pair(keys)
            units, at = np.unique(unit, return_inverse=True)
            precedes, other = np.divmod(other, layout.units)
            known = (class_of[other] >= 0) & (other != unit)
            slot = (at * 2 + precedes) * CLASSES + class_of[other]
            sums = np.bincount(slot[known], counts[known], len(units) * 2 * CLASSES).reshape(-1, 2, CLASSES)
            itself = (other == unit) & (precedes == 0)
            owns = np.bincount(at[itself], counts[itself], len(units))
            chosen = np.flatnonzero(units // layout.blocks % 2 == turn % 2) if turn is not None else range(len(units))
            new = []
            for i in chosen:
                (right, left), own, old, rest = sums[i], owns[i], class_of[units[i]], pairs
                if old >= 0:
                    rest = pairs.copy()
                    rest[old] -= right
                    rest[:, old] -= left
                    rest[old, old] -= own
                new.append(best_class(rest, right, left, own))
            yield pa.RecordBatch.from_arrays([pa.array(units[chosen], pa.int64()), pa.array(new, pa.int64())], ["unit", "class"])

    found = neighbours.rows.mapInArrow(moved, "unit bigint, class bigint").toPandas().to_numpy()
    class_of = class_of.copy()
    class_of[found[:, 0].astype(np.int64)] = found[:, 1]
    return class_of


def cluster(neighbours: Neighbours, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of each unit, and how often the classes follow each other.

    The most frequent units are exchanged one by one. Then all units join, and
    move in turns as long as that raises the likelihood.
    """

    def likelihood(pairs: np.ndarray) -> float:
        return n_log_n(pairs).sum() - n_log_n(pairs.sum(axis=0)).sum() - n_log_n(pairs.sum(axis=1)).sum()

    first = np.argsort(-counts, kind="stable")[:FIRST_UNITS]
    alone, class_of = np.full(len(counts), -1), np.full(len(counts), -1)
    alone[first] = np.arange(len(first))
    class_of[first] = exchange_clustering(group_pairs(neighbours, alone, len(first)))
    joined = move_units(neighbours, class_of, group_pairs(neighbours, class_of, CLASSES))
    class_of = np.where(class_of < 0, joined, class_of)
    # Endings never seen go with the rarest one.
    class_of[-1] = class_of[-2]
    pairs = group_pairs(neighbours, class_of, CLASSES)
    for turn in range(TURNS):
        moved = move_units(neighbours, class_of, pairs, turn)
        after = group_pairs(neighbours, moved, CLASSES)
        if likelihood(after) <= likelihood(pairs):
            break
        class_of, pairs = moved, after
    return class_of, pairs


@dataclass
class ClassModel:
    """The counts of the training words and what each step of a text costs, as log10 probabilities."""

    table: WordTable
    tokens: int
    distinct: int
    class_of: np.ndarray
    transition: np.ndarray  # from class to class
    emission: np.ndarray  # of a unit within its class; for an ending also what all its words share

    def score(self, text: bytes) -> tuple[int, int, float, float, list[bytes]]:
        """Tokens, known ones, the logs of their counts, the log probability, and the words still to be looked up.

        The counts of the last are not held here; each adds the log of its count to both sums.
        """
        tokens = words(text)
        places = self.table.place.of(tokens)
        units = self.table.units(tokens, places)
        classes = self.class_of[units]
        total = self.transition[np.append(self.class_of[self.table.place[END]], classes[:-1]), classes].sum() + self.emission[units].sum()
        held = places >= 0
        counts = self.table.counts[places[held]]
        logs = np.log10(counts + 1.0)
        rare = [tokens[i] for i in np.flatnonzero(~held).tolist()]
        return len(tokens), int((counts > 0).sum()), float(logs.sum()), float(total + logs[units[held] >= self.table.clustered].sum()), rare


def smoothed(pairs: np.ndarray, counts: np.ndarray, class_of: np.ndarray, ending_size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log10 of the class transitions, drawn towards the share of the class, and of the units within classes."""
    share = (pairs.sum(axis=0) + 1) / (pairs.sum() + CLASSES)
    transition = (pairs + 10 * share) / (pairs.sum(axis=1, keepdims=True) + 10)
    counts = counts + 1
    emission = counts / np.bincount(class_of, counts, CLASSES)[class_of]
    return np.log10(transition), np.log10(emission) - np.log10(ending_size)


def train_class_model(docs: DataFrame) -> tuple[ClassModel, DataFrame]:
    """Learn from all texts of ``docs``. Also returns the count of every word, for those that no task holds."""
    vocabulary = stored(word_counts(docs), "words")
    total = vocabulary.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()

    # The counts fall into a few hundred sizes, of which the largest that fit are held.
    size = F.floor(F.log2("count") * 16)
    held, least = 0, None
    for step, number in sorted(vocabulary.groupBy(size).count().collect(), reverse=True):
        if (held := held + number) > HELD_WORDS:
            break
        least = step
    kept = vocabulary.where((F.col("count") >= LEAST_COUNT) | (size >= least if least is not None else F.lit(False))).collect()
    counts = {bytes(r["word"]): r["count"] for r in kept} | {END: next((r[1] for r in vocabulary.where(F.col("word") == F.lit(END)).collect()), 0)}
    # Clustered words come first, of them the end.
    held_words = sorted(counts, key=lambda w: (w != END, counts[w] < LEAST_COUNT, w))
    clustered = sum(w == END or c >= LEAST_COUNT for w, c in counts.items())
    held_counts = np.array([counts[w] for w in held_words])

    # At most 65,792 endings of one or two bytes.
    ending = F.when(F.octet_length("word") < ENDING_LETTERS, F.col("word")).otherwise(F.expr(f"substring(word, -{ENDING_LETTERS}, {ENDING_LETTERS})"))
    rare = vocabulary.where((F.col("count") < LEAST_COUNT) & (F.col("word") != F.lit(END)))
    endings = rare.groupBy(ending.alias("ending")).agg(F.sum("count").alias("tokens"), F.count("*").alias("distinct")).collect()
    endings.sort(key=lambda r: (-r["tokens"], r["ending"]))
    ending_places = Places({bytes(r["ending"]): i for i, r in enumerate(endings)})
    table = WordTable(Places({w: i for i, w in enumerate(held_words)}), held_counts, clustered, ending_places)
    size_of = np.array([1.0] * clustered + [1.0 + r["tokens"] + r["distinct"] for r in endings] + [1.0])
    unit_counts = np.array([*held_counts[:clustered], *(r["tokens"] for r in endings), 0])

    class_of, pairs = cluster(count_neighbours(docs, table, total[0]), unit_counts)
    return ClassModel(table, total[0], total[1], class_of, *smoothed(pairs, unit_counts, class_of, size_of)), vocabulary


def score_documents(docs: DataFrame, model: ClassModel, vocabulary: DataFrame) -> DataFrame:
    """Log10 probability of every text: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``; a null text counts as empty, which is
    the end alone. ``base_score`` is that of the words by themselves, each
    counted once more than it occurred. Rows that repeat are scored each. Under
    a model that learned from no text, no word is known and all score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_tokens", "n_known", "logs", "score", "rare"]
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary())]
        for batch in batches:
            found = zip(*(shared.value.score(t.as_py()) for t in batch.column("text")), strict=True) if batch.num_rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(found, kinds, strict=True))], names)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, n_known bigint, logs double, score double, rare array<binary>"
    partly = docs.select("doc_id", text_bytes("text").alias("text")).mapInArrow(scored, schema)
    partly = stored(partly.withColumn("row", F.monotonically_increasing_id()), "scores")
    counted = partly.select("row", F.explode("rare").alias("word")).join(vocabulary, "word")
    counted = counted.groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("count") + 1)).alias("more_logs"))
    known, logs = F.coalesce("more_known", F.lit(0)), F.coalesce("more_logs", F.lit(0.0))
    each = float(np.log10(model.tokens + model.distinct + 1))
    return partly.drop("rare").join(counted, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + known).alias("n_known"),
        (F.col("logs") + logs - F.col("n_tokens") * each).alias("base_score"), (F.col("score") + logs).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that learned from six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model, vocabulary = train_class_model(docs.where(~held_out(7, 2)))
    scores = score_documents(docs, model, vocabulary)
    return scores.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
