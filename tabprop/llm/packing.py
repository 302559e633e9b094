"""Packing of tokenised documents into training sequences of fixed length.

Only the number of pieces of each length matters for a good packing, and there
are no more lengths than a sequence has tokens. So Spark counts the lengths, the
driver packs the counts by linear grouping, and Spark gives every piece its place:

1. Large lengths, in descending order, are cut into groups of equal cardinality and
   rounded up to the longest of their group.
2. For these few sizes, configurations are chosen that fill a sequence best, each
   used as often as its sizes last.
3. The actual pieces take the places of the rounded ones.
4. Small pieces go, longest first, to the fullest sequence that still has room.
"""

from __future__ import annotations

import array
import base64
import heapq
import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabprop.llm.common import in_parts, part_totals, running_sum, stored, texts

END = 0
SPECIAL = {"<|endoftext|>": 50256}
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# On some million blanks in a row the faster library's stack overflows.
LONG_BLANK = re.compile(r"\s{100000}")


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The byte-level vocabulary; special strings inside texts become their own token."""
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs},
                             special_tokens=SPECIAL)


def token_pieces(docs: DataFrame, tokenizer_dir: str, length: int = 2048) -> DataFrame:
    """The token ids of every document, then id 0, in pieces of at most ``length``.

    Rows of ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids``
    (little-endian unsigned 32-bit). Only the first piece of a longer document is
    shorter. Null and empty texts give one piece with id 0 alone.
    """
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), "rb") as file:
        rules = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)

        def token_ids(text: str) -> list[int]:
            if LONG_BLANK.search(text):
                return Tokenizer.from_buffer(rules.value).encode(text, add_special_tokens=False).ids
            special = any(s in text for s in SPECIAL)
            return encoding.encode(text, allowed_special="all") if special else encoding.encode_ordinary(text)

        for batch in batches:
            rows, places, pieces, size = [], [], [], 0
            for row, text in enumerate(texts(batch.column(1))):
                ids = token_ids((text or b"").decode()) + [END]
                data = memoryview(array.array("I", ids)).cast("B")
                cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    places.append((piece, a, b - a))
                    pieces.append(bytes(data[4 * a:4 * b]))
                size += len(ids)
                if size >= 1 << 22 or row == batch.num_rows - 1:
                    piece, start, count = np.array(places, np.int64).T
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), pa.array(piece.astype(np.int32)), pa.array(start),
                         pa.array(count), pa.array(pieces, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])
                    rows, places, pieces, size = [], [], [], 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def _groups(large: dict[int, int], groups: int) -> list[tuple[int, list[list[int]]]]:
    """``(rounded size, runs of [actual length, count])`` of equally many pieces, longest first."""
    each = max(1, -(-sum(large.values()) // groups))
    out, room = [], 0
    for size in sorted(large, reverse=True):
        count = large[size]
        while count:
            if not room:
                out.append((size, []))
                room = each
            taken = min(room, count)
            out[-1][1].append([size, taken])
            count, room = count - taken, room - taken
    return out


def _configuration(sizes: dict[int, int], first: int, capacity: int) -> Counter:
    """The longest size left with those others that fill the sequence best."""
    room, best = capacity - first, Counter([first])
    stock = Counter(sizes)
    stock[first] -= 1
    usable = [s for s, n in stock.items() if n > 0 and s <= room]
    reach, fits = [1], (1 << (room + 1)) - 1
    while reach[-1] and usable:
        step = 0
        for s in usable:
            step |= reach[-1] << s
        reach.append(step & fits)
    total = max((r.bit_length() - 1 for r in reach if r), default=0)
    turn = next((k for k, r in enumerate(reach) if r >> total & 1), 0)
    while turn and total:
        turn -= 1
        s = next((s for s in usable if total >= s and reach[turn] >> (total - s) & 1 and stock[s] > 0), None)
        if s is None:
            break
        best[s] += 1
        stock[s] -= 1
        total -= s
    return best


def pack_counts(counts: dict[int, int], capacity: int, groups: int = 256, small: int = 8) -> list[tuple[int, Counter]]:
    """``(number of sequences, lengths in each)`` for ``counts`` pieces of each length.

    Lengths up to ``capacity // small`` are small. The work depends on ``capacity``
    and ``groups``, not on how many pieces there are.
    """
    edge = capacity // small
    grouped = _groups({s: n for s, n in counts.items() if s > edge and n}, groups)
    stock: dict[int, int] = Counter()
    actual: dict[int, list[list[int]]] = defaultdict(list)
    for size, runs in grouped:
        stock[size] += sum(n for _, n in runs)
        actual[size] += runs
    packed: list[tuple[int, Counter]] = []
    while stock:
        parts = _configuration(stock, max(stock), capacity)
        times = min(stock[s] // n for s, n in parts.items())
        for s, n in parts.items():
            stock[s] -= times * n
            if not stock[s]:
                del stock[s]
        while times:  # substitute pieces; a run of sequences ends where one of its lengths does
            places, run = [s for s, n in parts.items() for _ in range(n)], times
            chosen, used = [], Counter()
            for s in places:
                at = used[s]
                used[s] += 1
                chosen.append(actual[s][min(at, len(actual[s]) - 1)])
            shared = Counter(map(id, chosen))
            run = min([run, *(piece[1] // shared[id(piece)] for piece in chosen)])
            if not run:  # fewer pieces left in a run than places: fill one sequence piece by piece
                chosen, run = [], 1
                for s in places:
                    source = next(piece for piece in actual[s] if piece[1] > sum(c is piece for c in chosen))
                    chosen.append(source)
            packed.append((run, Counter(piece[0] for piece in chosen)))
            for piece in chosen:
                piece[1] -= run
            for s in parts:
                actual[s] = [piece for piece in actual[s] if piece[1]]
            times -= run
    return _best_fit(packed, {s: n for s, n in counts.items() if s <= edge and n}, capacity)


def _best_fit(packed: list[tuple[int, Counter]], small: dict[int, int], capacity: int) -> list[tuple[int, Counter]]:
    """Add small lengths, longest first, each to the fullest sequences with room for it."""
    room: dict[int, list[tuple[int, Counter]]] = defaultdict(list)
    for run, parts in packed:
        room[capacity - sum(s * n for s, n in parts.items())].append((run, parts))
    for size in sorted(small, reverse=True):
        left = small[size]
        spaces = [r for r in room if r >= size]
        heapq.heapify(spaces)
        while left:
            if not spaces:
                each = min(capacity // size, left)
                run = left // each
                room[capacity - each * size].append((run, Counter({size: each})))
                if capacity - each * size >= size:
                    heapq.heappush(spaces, capacity - each * size)
                left -= run * each
                continue
            space = spaces[0]
            if not room[space]:
                heapq.heappop(spaces)
                continue
            run, parts = room[space].pop()
            each = min(space // size, left)
            filled = min(run, left // each)
            if run > filled:
                room[space].append((run - filled, parts))
            if not space - each * size in room and space - each * size >= size:
                heapq.heappush(spaces, space - each * size)
            elif space - each * size >= size and not room[space - each * size]:
                heapq.heappush(spaces, space - each * size)
            room[space - each * size].append((filled, parts + Counter({size: each})))
            left -= filled * each
    return [entry for entries in room.values() for entry in entries]


def pack(pieces: DataFrame, capacity: int = 2048, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``, their place in as few sequences as found.

    Any table with a ``length`` from 1 to ``capacity`` will do; its other columns are
    kept, and ``order`` names those that tell rows apart. Only the number of pieces of
    each length reaches the driver. An empty table gives none.
    """
    spark = pieces.sparkSession
    counts = dict(map(tuple, pieces.groupBy("length").count().collect()))
    used, sequence, slots = Counter(), 0, []
    for run, parts in pack_counts(counts, capacity):
        offset = 0
        for size in sorted(parts, reverse=True):
            for _ in range(parts[size]):
                slots.append((size, used[size], sequence, offset))
                used[size] += run
                offset += size
        sequence += run
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    plan = spark.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, first, sequence, offset = plan.value.T
        starts = (size << 48) + first
        for batch in batches:
            rank = batch.column(batch.num_columns - 1).to_numpy()
            length = batch.column(batch.schema.get_field_index("length")).to_numpy()
            at = np.searchsorted(starts, (length.astype(np.int64) << 48) + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[at] + rank - first[at]), pa.array(offset[at])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    parts = in_parts(pieces.withColumn("__one", F.lit(1).cast("bigint")), list(order))
    ranked = running_sum(parts, part_totals(parts, "length", "__one"), "length", "__one", list(order), "__rank")
    ready = ranked.select(*[F.col(f"`{c}`") for c in pieces.columns], "__rank")
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")}).schema
    return ready.mapInArrow(run, schema)


def packed_sequences(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048) -> DataFrame:
    """Every piece of every document with its token ids and its place in a sequence."""
    return pack(stored(token_pieces(docs, tokenizer_dir, capacity), "pieces"), capacity)


def row_places(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``place``, which grows in the order of the rows.

    A table read from files has the order in which they were written, whatever way
    Spark splits them; anything else has the order that its plan gives.
    """
    if not (docs._jdf.queryExecution().analyzed().children().isEmpty() and docs.inputFiles()):
        return docs.withColumn("place", F.monotonically_increasing_id())
    rows = docs.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    sizes = dict(map(tuple, rows.groupBy("__file").count().collect()))
    names = sorted(sizes, key=lambda name: (len(name), name))
    firsts = np.cumsum([0] + [sizes[name] for name in names]).tolist()
    table = docs.sparkSession.createDataFrame(list(zip(names, firsts)), "__file string, __first bigint")
    return rows.join(F.broadcast(table), "__file").withColumn("place", F.col("__first") + F.col("__row")).select(*docs.columns, "place")


def pack_section(pieces: pa.Table, capacity: int) -> pa.Table:
    """Pack one section; its sequences are numbered by the mean place of their pieces."""
    place, piece, length = (pieces[c].to_numpy() for c in ("place", "piece", "length"))
    waiting = defaultdict(list)
    for row in np.lexsort((piece, place))[::-1].tolist():
        waiting[int(length[row])].append(row)
    filled = [[waiting[size].pop() for size in sorted(parts, reverse=True) for _ in range(parts[size])]
              for run, parts in pack_counts({size: len(rows) for size, rows in waiting.items()}, capacity) for _ in range(run)]
    filled.sort(key=lambda rows: (place[rows].mean(), rows))
    sequence, offset = np.empty(len(place), np.int64), np.empty(len(place), np.int64)
    for number, rows in enumerate(filled):
        sequence[rows] = number
        offset[rows] = np.cumsum(length[rows]) - length[rows]
    return pieces.drop_columns(["place"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))


def ordered_sequences(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048, section: int = 1024) -> DataFrame:
    """``packed_sequences`` that follow the order of ``docs``.

    Each ``section`` of successive documents is packed on its own, so a sequence only has
    pieces that are near each other in training, and two uses of a document stay apart.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    placed = row_places(docs).select(F.struct("doc_id", "place").alias("doc_id"), "text")
    pieces = token_pieces(placed, tokenizer_dir, capacity).select(
        F.floor(F.col("doc_id.place") / section).alias("section"), "doc_id.place", "doc_id.doc_id", "piece", "start", "length", "ids")
    packed = stored(pieces.groupBy("section").applyInArrow(
        lambda rows: pack_section(rows, capacity),
        f"section bigint, doc_id {kind}, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint"), "sections")
    sizes = sorted(map(tuple, packed.groupBy("section").agg(F.max("sequence_id") + 1).collect()))
    firsts = np.cumsum([0] + [n for _, n in sizes]).tolist()
    table = spark.createDataFrame([(s, first) for (s, _), first in zip(sizes, firsts)], "section bigint, __first bigint")
    return packed.join(F.broadcast(table), "section").withColumn(
        "sequence_id", F.col("sequence_id") + F.col("__first")).drop("section", "__first")
