"""Encode texts to SentencePiece ids and decode them, whatever a text's length.

A text's encoding is the one path of pieces through it in which every two
neighbours are stable: encoded together, they come out as the same two pieces.
Giving stable neighbours weight 0 and all others minus infinity makes encoding
a search for the best path, and best paths can be computed in parallel.

A long text is split into chunks at fixed places.  The states at a cut are the
pieces that could lie across it.  Each chunk yields its transfer matrix: the
weight of the best path from every state at its left edge to every state at its
right edge, where sums are maxima and products are sums (max-plus algebra).
The products of these small matrices give the state at every cut, and then each
chunk traces its own path between two known states, apart from all others.

Between some characters no piece of the vocabulary reaches across.  There the
text falls into segments that are encoded on their own, and repeated segments
are looked up.  The ids equal those of the SentencePiece library for the same
model.  Models must use byte pairs, keep texts as they are (identity
normalisation) and add a leading space.

Defined results: a null text gives null, an empty one no ids.  Decoding gives
the text back exactly, except that U+2581, the mark for a space, becomes one.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.tables import saved
from staylens.llm.words import BLOCK_BYTES, slices

SPACE = "▁"
_LETTER = "A-Za-zÀ-ɏ"
_SEGMENTS = re.compile(rf"{SPACE}*[^\w\n{SPACE}]*[{_LETTER}]+(?!\w)|{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
_ACROSS_SEGMENTS = re.compile(rf"[{_LETTER}]\W|[^{SPACE}]{SPACE}|\n")
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"
"""A model's normaliser settings with ``add_dummy_prefix`` off, to append to its file."""
_KNOWN_SEGMENTS = 100_000

State = tuple[str, int]
"""The piece across a cut, and how many characters it reaches beyond."""
BEGIN: State = ("", 0)
Matrix = dict[State, dict[State, float]]


class Vocabulary:
    """The pieces of one model, and the ids of segments seen so far."""

    def __init__(self, model: bytes) -> None:
        self.known: dict[str, bytes] = {}
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model + _NO_LEADING_SPACE)
        p = self.processor
        if p.encode("ﬁ ", out_type=str) != ["ﬁ", SPACE]:
            raise ValueError("the model changes texts before it encodes them")
        pieces = [p.id_to_piece(i) for i in range(p.get_piece_size())]
        plain = [i for i in range(len(pieces)) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i))]
        self.pieces = {pieces[i] for i in plain}
        self.reach = max(map(len, self.pieces))
        apart = not any(_ACROSS_SEGMENTS.search(piece) for piece in self.pieces)
        self.segments = _SEGMENTS if apart else re.compile(r"(?s).+")
        self.spelled = [b""] * len(pieces)
        for i in plain:
            self.spelled[i] = pieces[i].replace(SPACE, " ").encode()
        for i in range(len(pieces)):
            if p.is_byte(i):
                self.spelled[i] = bytes([int(pieces[i][1:-1], 16)])
        self.stable = lru_cache(maxsize=200_000)(self._stable)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of texts in which spaces are marked; segments not seen before are encoded together.

        Ids are kept as bytes, which join without a Python object for each id.
        """
        found = [self.segments.findall(text) for text in texts]
        if len(self.known) >= _KNOWN_SEGMENTS:
            self.known.clear()
        new = list(set(chain.from_iterable(found)).difference(self.known))
        for segment, ids in zip(new, self.processor.encode(new, num_threads=1)):
            self.known[segment] = array("i", ids).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, segments)), np.int32) for segments in found]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]

    def _stable(self, left: str, right: str) -> bool:
        return self.processor.encode(left + right) == [*self.processor.encode(left), *self.processor.encode(right)]

    def is_piece(self, part: str) -> bool:
        """Whether the part is a piece, or one character that is spelled in bytes."""
        return part in self.pieces or len(part) == 1

    def states(self, left: str, right: str) -> list[State]:
        """Every piece that could lie across or end at the cut between two texts."""
        return [
            (left[-a:] + right[:b], b)
            for a in range(1, min(self.reach, len(left)) + 1)
            for b in range(min(self.reach - a, len(right)) + 1)
            if self.is_piece(left[-a:] + right[:b])
        ]

    def paths(self, text: str, start: int, piece: str) -> dict[int, str]:
        """For each place that stable pieces reach from ``start``, after ``piece``, the last of them."""
        last = {start: piece}
        for at in range(start + 1, len(text) + 1):
            for size in range(1, min(self.reach, at - start) + 1):
                before, part = last.get(at - size), text[at - size : at]
                if before is not None and self.is_piece(part) and (not before or self.stable(before, part)):
                    last[at] = part
                    break
        return last


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _inner_cuts(v: Vocabulary, chunk: str) -> tuple[int, int] | None:
    """The first and last place inside a chunk, past the reach of outer pieces, that no piece crosses."""
    ends = np.cumsum([len(s) for s in v.segments.findall(chunk)])[:-1]
    ends = ends[ends >= v.reach]
    return (int(ends[0]), int(ends[-1])) if len(ends) else None


def _leaving(last: dict[int, str], n: int) -> Iterator[State]:
    return ((piece, at - n) for at, piece in last.items() if at >= n and at - len(piece) < n)


def transfer(v: Vocabulary, left: str, chunk: str, right: str) -> Matrix:
    """A chunk's max-plus transfer matrix; absent entries are minus infinity."""
    entries = v.states(left, chunk) if left else [BEGIN]
    cuts, text = _inner_cuts(v, chunk), chunk + right
    if not cuts:
        reached = {e: dict.fromkeys(_leaving(v.paths(text, e[1], e[0]), len(chunk)), 0.0) for e in entries}
        return {e: leaving for e, leaving in reached.items() if leaving}
    first, final = cuts
    leaving = dict.fromkeys(_leaving(v.paths(text[final:], 0, ""), len(chunk) - final), 0.0)
    return {e: leaving for e in entries if first in v.paths(chunk[:first], e[1], e[0])}


def product(one: Matrix, other: Matrix) -> Matrix:
    """The max-plus product of two transfer matrices; it is associative."""
    out: Matrix = {}
    for enter, middles in one.items():
        row = out.setdefault(enter, {})
        for middle, weight in middles.items():
            for leave, more in other.get(middle, {}).items():
                row[leave] = max(row.get(leave, float("-inf")), weight + more)
    return out


def states_at_cuts(matrices: list[Matrix]) -> list[State]:
    """The state at the right edge of every chunk on the best path through all of them."""
    upto = [matrices[0]]
    for matrix in matrices[1:]:
        upto.append(product(upto[-1], matrix))
    ends = [(weight, leave) for leave, weight in upto[-1][BEGIN].items() if leave[1] == 0]
    path = [max(ends)[1]]
    for before, matrix in zip(upto[-2::-1], matrices[:0:-1]):
        path.append(max((w + matrix[m][path[-1]], m) for m, w in before[BEGIN].items() if path[-1] in matrix.get(m, {}))[1])
    return path[::-1]


def _back(v: Vocabulary, last: dict[int, str], at: int, start: int) -> list[int]:
    found = []
    while at > start:
        found.append(v.processor.encode(last[at]))
        at -= len(last[at])
    return list(chain.from_iterable(reversed(found)))


def backtrace(v: Vocabulary, chunk: str, right: str, enter: State, leave: State) -> list[int]:
    """The ids of the pieces that begin in a chunk, given the states at its edges."""
    cuts, text, end = _inner_cuts(v, chunk), chunk + right, len(chunk) + leave[1]
    if not cuts:
        last = v.paths(text[: end], enter[1], enter[0])
        return _back(v, last, end, enter[1])
    first, final = cuts
    head = _back(v, v.paths(chunk[:first], enter[1], enter[0]), first, enter[1])
    tail = _back(v, v.paths(text[final:end], 0, ""), end - final, 0)
    return head + v.encode([chunk[first:final]])[0].tolist() + tail


def _encode_short(model: Broadcast, text: Column, decoded: bool) -> Column:
    @F.arrow_udf("struct<tokens: array<int>, decoded_crc32: bigint>")
    def encode(column: pa.Array) -> pa.Array:
        v, ids, sums = vocabulary(model.value), [], []
        for part in slices(column, BLOCK_BYTES):
            marked = [SPACE + text.replace(" ", SPACE) if text else "" for text in part.to_pylist()]
            own = v.encode(marked)
            ids += own
            sums += [crc32(v.decode(x).encode()) for x in own] if decoded else [None] * len(own)
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        gone = np.array(column.is_null().to_pylist(), bool)
        flat = pa.array(np.concatenate([*ids, np.zeros(0, np.int32)]))
        tokens = pa.ListArray.from_arrays(pa.array(ends, mask=np.append(gone, False)), flat)
        checked = pa.array([None if none else x for none, x in zip(gone, sums)], pa.int64())
        return pa.StructArray.from_arrays([tokens, checked], names=["tokens", "decoded_crc32"])

    return encode(text)


def cut_text(text: str, chunk_chars: int, reach: int) -> Iterator[dict]:
    """The chunks of a text with its spaces marked, each with what ``reach`` lets it see of its neighbours."""
    marked = SPACE + text.replace(" ", SPACE)
    for at in range(0, len(marked), chunk_chars):
        end = at + chunk_chars
        yield {"at": at, "before": marked[max(0, at - reach) : at], "chunk": marked[at:end], "after": marked[end : end + reach]}


_CHUNK = pa.schema({"row": pa.int64(), "at": pa.int64(), "before": pa.string(), "chunk": pa.string(), "after": pa.string()})
_ENTRY = pa.schema(
    {"row": pa.int64(), "at": pa.int64(), "enter": pa.string(), "enter_by": pa.int64(), "leave": pa.string(), "leave_by": pa.int64(), "weight": pa.float64()}
)
_STATES = pa.schema(list(_ENTRY)[:-1])
_PART = pa.schema({"row": pa.int64(), "at": pa.int64(), "ids": pa.list_(pa.int32())})


def _as_ddl(schema: pa.Schema) -> str:
    kinds = {pa.int64(): "bigint", pa.string(): "string", pa.float64(): "double", pa.list_(pa.int32()): "array<int>"}
    return ", ".join(f"{field.name} {kinds[field.type]}" for field in schema)


def _encode_long(texts: DataFrame, model: Broadcast, chunk_chars: int) -> DataFrame:
    """``(row, tokens)`` for ``(row, text)``, each text worked on in chunks by many tasks."""
    reach = vocabulary(model.value).reach

    def to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row"), batch.column("text")):
                for chunk in cut_text(text.as_py(), chunk_chars, reach):
                    yield pa.RecordBatch.from_pylist([{"row": row.as_py()} | chunk], _CHUNK)

    chunks = saved(texts.select("row", "text").mapInArrow(to_chunks, _as_ddl(_CHUNK)).repartition("row", "at"), "text-chunks")

    def to_matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary(model.value)
        for r in (r for batch in batches for r in batch.to_pylist()):
            rows = [
                {"row": r["row"], "at": r["at"], "enter": enter[0], "enter_by": enter[1], "leave": leave[0], "leave_by": leave[1], "weight": weight}
                for enter, row in transfer(v, r["before"], r["chunk"], r["after"]).items()
                for leave, weight in row.items()
            ]
            yield pa.RecordBatch.from_pylist(rows, _ENTRY)

    entries = chunks.mapInArrow(to_matrix, _as_ddl(_ENTRY))

    def to_states(table: pa.Table) -> pa.Table:
        matrices: dict[int, Matrix] = {}
        rows = table.sort_by("at").to_pylist()
        for r in rows:
            matrices.setdefault(r["at"], {}).setdefault((r["enter"], r["enter_by"]), {})[r["leave"], r["leave_by"]] = r["weight"]
        leaves = states_at_cuts(list(matrices.values()))
        enters = [BEGIN, *leaves[:-1]]
        found = [
            {"row": rows[0]["row"], "at": at, "enter": e[0], "enter_by": e[1], "leave": x[0], "leave_by": x[1]}
            for at, e, x in zip(matrices, enters, leaves)
        ]
        return pa.Table.from_pylist(found, _STATES)

    states = entries.groupBy("row").applyInArrow(to_states, _as_ddl(_STATES))

    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary(model.value)
        for r in (r for batch in batches for r in batch.to_pylist()):
            ids = backtrace(v, r["chunk"], r["after"], (r["enter"], r["enter_by"]), (r["leave"], r["leave_by"]))
            yield pa.RecordBatch.from_pylist([{"row": r["row"], "at": r["at"], "ids": ids}], _PART)

    parts = chunks.join(states, ["row", "at"]).mapInArrow(to_ids, _as_ddl(_PART))
    listed = F.array_sort(F.collect_list(F.struct("at", "ids")))
    return parts.groupBy("row").agg(F.flatten(listed["ids"]).alias("tokens"))


def encode(
    docs: DataFrame,
    model_file: str,
    doc_id: str = "doc_id",
    text: str = "text",
    chunk_chars: int = 50_000,
    decoded: bool = False,
) -> DataFrame:
    """``(doc_id, tokens)`` for every document; texts longer than a chunk are encoded in parallel parts.

    With ``decoded`` the ids are decoded again, and ``decoded_crc32`` is the checksum of the text they give.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    is_long = F.coalesce(F.length("text") >= chunk_chars, F.lit(False))
    short = named.filter(~is_long).select("doc_id", _encode_short(model, F.col("text"), decoded).alias("e")).select("doc_id", "e.*")
    long = saved(named.filter(is_long).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    checksum = F.crc32(decode(F.col("tokens"), model)) if decoded else F.lit(None).cast("bigint")
    encoded = long.select("doc_id", "row").join(_encode_long(long, model, chunk_chars), "row")
    both = short.union(encoded.select("doc_id", "tokens", checksum.alias("decoded_crc32")))
    return both if decoded else both.drop("decoded_crc32")


def decode(tokens: Column, model: Broadcast) -> Column:
    """The texts that ids stand for; ``model`` is the broadcast content of the model's file."""

    @F.arrow_udf("string")
    def to_text(column: pa.Array) -> pa.Array:
        v = vocabulary(model.value)
        return pa.array([None if ids.values is None else v.decode(ids.values.to_numpy()) for ids in column], pa.string())

    return to_text(tokens)
