"""Best-fit packing of tokenized documents into fixed-length training sequences.

Partitions pack their pieces by best fit and emit the nearly full sequences.
What is left over moves up a tree: the underfull sequences of several partitions
are merged as items and packed again, until few are left or a round gains nothing.
"""

from __future__ import annotations

import array
import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from ordermart.llm.texts import map_texts

END_OF_TEXT = 1
TASK_ITEMS = 100_000    # underfull sequences that one task packs again
KNOWN_WORDS = 1_000_000  # tokenized words that a worker remembers, in about 200 MB
WORDS_AT_ONCE = 10_000   # new words of a text that are tokenized in one call
PIECE = "struct<doc_id:{id}, piece:int, start:bigint, length:bigint, ids_crc32:bigint>"


class WordIds(dict):
    """Token ids of single words as little-endian unsigned 32-bit numbers, remembered once computed.

    For tokenizers that drop white space and never join tokens across it. New words of a text are tokenized together.
    """

    def __init__(self, path: str, most: int):
        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_file(path), most

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.most:
            self.clear()
        ids = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        self[word] = found = array.array("I", ids).tobytes()
        return found

    def learn(self, words: list[bytes]) -> None:
        """Tokenize words together, one per line: a call costs more than a short word."""
        if len(self) + len(words) > self.most:
            self.clear()
        lines = [word.decode("utf-8", "replace") for word in words]
        found = self.tokenizer.encode("\n".join(lines), add_special_tokens=False)
        starts = np.fromiter((start for start, _ in found.offsets), np.int64, len(found))
        ends = np.cumsum([len(line) + 1 for line in lines])
        cuts = (4 * np.searchsorted(starts, ends)).tolist()
        ids = array.array("I", found.ids).tobytes()
        self.update(zip(words, map(ids.__getitem__, map(slice, [0, *cuts], cuts))))

    def of_text(self, text: bytes) -> bytes:
        words = text.split()
        new = [word for word in set(words) if word not in self]
        for at in range(0, len(new), WORDS_AT_ONCE):
            self.learn(new[at:at + WORDS_AT_ONCE])
        return b"".join(map(self.__getitem__, words))


@functools.cache
def word_ids(path: str, most: int) -> WordIds:
    """One memory of words per worker process, shared by its tasks."""
    return WordIds(path, most)


def tokenized_pieces(docs: DataFrame, tokenizer: str, length: int = 4096,
                     known_words: int = KNOWN_WORDS) -> DataFrame:
    """Cut each document's token ids, closed by the end-of-text id, into pieces of at most ``length``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length``
    and ``ids_crc32``.  Null and empty texts have the end-of-text id only.  Each worker
    keeps the ids of up to ``known_words`` words until it ends: fewer take less memory
    and more time, and don't change the result.
    """
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def cut(text: bytes | None) -> tuple[list[tuple[int, int]]]:
        ids = word_ids(tokenizer, known_words).of_text(text or b"") + end
        return ([{"length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                 for at in range(0, len(ids), 4 * length) for part in [ids[at:at + 4 * length]]],)

    pieces = map_texts(docs, "pieces array<struct<length:long, ids_crc32:long>>", cut)
    return pieces.select("doc_id", F.posexplode("pieces").alias("piece", "made")).select(
        "doc_id", "piece", (F.col("piece").cast("long") * length).alias("start"), "made.*")


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: longest first, each into the fullest open bin that has room."""
    bins = np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by room left
    rooms, count = 0, 0  # rooms: bit r is set if a bin with room r is open
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, at, count = capacity, count, count + 1
        bins[item] = at
        if room > size:
            open_bins[room - size].append(at)
            rooms |= 1 << (room - size)
    return bins


def _pack(frames: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """Join the items of one partition into fuller ones; an item is its length and its pieces."""
    frames = [f for f in frames if len(f)]
    if not frames:
        return
    items = pd.concat(frames, ignore_index=True)
    lengths = items["filled"].to_numpy(np.int64)
    bins = best_fit(lengths, capacity)
    order = np.argsort(bins, kind="stable")
    firsts = np.flatnonzero(np.diff(bins[order], prepend=-1))
    members = items["pieces"].to_numpy()[order]
    yield pd.DataFrame({
        "filled": np.add.reduceat(lengths[order], firsts),
        "pieces": [[p for group in members[a:b] for p in group]
                   for a, b in zip(firsts, np.append(firsts[1:], len(order)))]})


def _place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per piece, with its sequence and its offset there."""
    for frame in frames:
        members = frame["pieces"].tolist()
        pieces = pd.DataFrame([p for group in members for p in group],
                              columns=["doc_id", "piece", "start", "length", "ids_crc32"])
        pieces["sequence_id"] = np.repeat(frame["sequence_id"].to_numpy(), [len(m) for m in members])
        ends = pieces.groupby("sequence_id")["length"].cumsum()
        yield pieces.assign(offset=ends - pieces["length"])


def pack_pieces(pieces: DataFrame, capacity: int = 4096, slack: int = 8, max_rounds: int = 6) -> DataFrame:
    """Place pieces in as few sequences of ``capacity`` tokens as best fit finds.

    Adds ``sequence_id`` and ``offset`` (gapless from 0 in each sequence) to every
    row of ``pieces``.  Sequences with at most ``slack`` free tokens are final; the
    others are merged in up to ``max_rounds`` further rounds.  All are returned.
    """
    id_type = pieces.schema["doc_id"].dataType.simpleString()
    schema = f"filled long, pieces array<{PIECE.format(id=id_type)}>"
    items = pieces.select(F.col("length").alias("filled"), F.array(F.struct(
        "doc_id", "piece", "start", "length", "ids_crc32")).alias("pieces"))
    pack = functools.partial(_pack, capacity=capacity)
    done, before, tasks = [], None, None
    for _ in range(max_rounds + 1):
        packed = items.mapInPandas(pack, schema).checkpoint()
        done.append(packed.where(F.col("filled") >= capacity - slack))
        items = packed.where(F.col("filled") < capacity - slack)
        left, smallest = items.agg(F.count("*"), F.min("filled")).first()
        # No round helps after one task has packed all, or if no two sequences fit together.
        if left < 2 or left == before or tasks == 1 or 2 * smallest > capacity:
            break
        before, tasks = left, 1 + left // TASK_ITEMS
        items = items.repartition(tasks)
    done.append(items)
    packed = functools.reduce(DataFrame.unionAll, done).withColumn("sequence_id", F.monotonically_increasing_id())
    return packed.mapInPandas(_place, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, "
                                      "sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 4096,
                   known_words: int = KNOWN_WORDS) -> DataFrame:
    """Tokenize, cut and pack every row of ``docs``; one row per piece (see the two steps above)."""
    return pack_pieces(tokenized_pieces(docs, tokenizer, length, known_words), length)
