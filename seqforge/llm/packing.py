"""Pack tokenized documents into training sequences of bounded length.

Best-two-fit: a sequence takes the longest piece left and then, again and again,
the longest that still fits.  If a gap remains, its shortest piece may give way
to two others that together fill the gap more tightly.

Texts are tokenized where they are read.  Only one small row per piece is
shuffled, in groups of some thousand pieces, so a group fits in memory however
large the corpus; at most about one sequence per group is left partly empty.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seqforge.llm.text import read_table, utf8

MAX_TOKENS = 4096
END_ID = 1
GROUP_ROWS = 1 << 14
_CACHED_WORDS = 1 << 20
_PUNCTUATION = b".,;:!?*$%&#|()\""  # no apostrophe: the tokenizer keeps endings such as 's together


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit integers.

    The tokenizer splits at white space first, and between letters and
    punctuation, so a text's ids are those of such parts in turn, and each
    distinct part is encoded once per Python worker.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer)
        self.model = self.tokenizer.model

    def learn(self, words: set[bytes]) -> None:
        """Encode the words not yet known."""
        if len(self) > _CACHED_WORDS:
            self.clear()
        new = [w for w in words if w not in self]
        cut = {}
        for word in new:
            core = word.rstrip(_PUNCTUATION)
            if core != word and core[-1:].isalpha() and b"<|" not in word:
                cut[word] = core, word[len(core):]
        parts = {part for word in new for part in cut.get(word, (word,)) if part not in self}
        plain = {part for part in parts if part.isalpha()}
        for part in plain:
            self[part] = np.array([t.id for t in self.model.tokenize(part.lower().decode())], "<u4").tobytes()
        self._encode_together(list(parts - plain))
        for word, (core, tail) in cut.items():
            self[word] = self[core] + self[tail]

    def _encode_together(self, parts: list[bytes]) -> None:
        if not parts:
            return
        texts = [part.decode("utf-8", "replace") for part in parts]
        encoded = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        ends = np.cumsum([len(t) + 1 for t in texts])
        starts = np.fromiter((start for start, _ in encoded.offsets), "i8", len(encoded.ids))
        ids, begin = np.array(encoded.ids, "<u4").tobytes(), 0
        for part, end in zip(parts, (np.searchsorted(starts, ends) * 4).tolist()):
            self[part] = ids[begin:end]
            begin = end

    def encode(self, words: list[bytes]) -> bytes:
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def _word_ids(tokenizer: str) -> WordIds:
    return WordIds(tokenizer)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(docs: DataFrame, tokenizer: str, max_tokens: int = MAX_TOKENS, keep_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` (and ``ids``) of every document's tokens.

    A document is its text's ids and one end id. Only documents longer than
    ``max_tokens`` are cut. Null and empty texts are the end id alone.
    """
    end, width = np.array([END_ID], "<u4").tobytes(), 4 * max_tokens
    fields = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _word_ids(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                # The tokenizer lowers letters itself, but looks for its special tokens before.
                texts = [(text if b"<|" in text else text.lower()).split() for text in part["text"]]
                known.learn(set().union(*texts))
                rows = []
                for doc_id, words in zip(part["doc_id"], texts):
                    ids = known.encode(words) + end
                    for piece, begin in enumerate(range(0, len(ids), width)):
                        own = ids[begin:begin + width]
                        row = (doc_id, piece, begin // 4, len(own) // 4, zlib.crc32(own))
                        rows.append((*row, np.frombuffer(own, "<i4")) if keep_ids else row)
                frame = pd.DataFrame(rows, columns=[f.split()[0] for f in fields.split(", ")])
                yield frame.astype({"doc_id": "Int64"})

    return docs.select("doc_id", utf8(F.col("text")).alias("text")).mapInPandas(cut, fields)


def best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions in ``lengths`` that share a sequence, one list per sequence."""
    held: dict[int, list[int]] = {}
    for at, length in enumerate(lengths):
        held.setdefault(length, []).append(at)
    sizes = sorted(held)

    def take(size: int) -> int:
        at = held[size].pop()
        if not held[size]:
            del held[size], sizes[bisect_right(sizes, size) - 1]
        return at

    def give_back(size: int, at: int) -> None:
        if size not in held:
            insort(sizes, size)
        held.setdefault(size, []).append(at)

    def best_pair(room: int, more_than: int) -> tuple[int, int] | None:
        best, pair = more_than, None
        for a in sizes:
            if 2 * a > room:
                break
            b = sizes[bisect_right(sizes, room - a) - 1]
            if (a != b or len(held[a]) > 1) and a + b > best:
                best, pair = a + b, (a, b)
                if best == room:
                    break
        return pair

    sequences = []
    while sizes:
        sequence, gap = [], capacity
        while sizes and sizes[0] <= gap:
            size = sizes[bisect_right(sizes, gap) - 1]
            sequence.append((size, take(size)))
            gap -= size
        if gap and sizes and (pair := best_pair(gap + sequence[-1][0], sequence[-1][0])):
            out = sequence.pop()
            sequence += [(size, take(size)) for size in pair]
            give_back(*out)
        sequences.append([at for _, at in sequence])
    return sequences


def pack_pieces(pieces: DataFrame, rows: int, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``; ``rows`` is about their number.

    The placement depends on the rows alone, not on their order or partitioning.
    """
    groups = max(1, round(rows / GROUP_ROWS))
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).drop("_group").schema

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop(columns="_group").sort_values(["length", "doc_id", "piece"], ignore_index=True)
        lengths = group["length"].tolist()
        sequence_id, offset = np.zeros(len(group), "i8"), np.zeros(len(group), "i8")
        for number, sequence in enumerate(best_two_fit(lengths, max_tokens)):
            filled = 0
            for at in sequence:
                sequence_id[at], offset[at] = (key[0] << 32) + number, filled
                filled += lengths[at]
        return group.assign(sequence_id=sequence_id, offset=offset)

    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return grouped.groupBy("_group").applyInPandas(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Where each piece of each document lies in the training sequences. Repeated rows are packed each."""
    return pack_pieces(token_pieces(docs, tokenizer or default_tokenizer(), max_tokens), docs.count(), max_tokens)


def packed_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packing plan of the whole document table."""
    return pack_documents(read_table(spark, base_dir, "documents"))
