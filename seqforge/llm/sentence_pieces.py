"""Encoding and decoding with SentencePiece vocabularies of the merge type.

A text starts as single characters.  An agenda holds every pair of neighbours
that forms a piece, best score first and leftmost first among equals; merging a
pair adds its new neighbours to the agenda.  Characters without a piece become
bytes.

No piece of such a vocabulary has a blank after another character, or a line
break beside one.  So a text's parts between these places are encoded apart, each
distinct part once per Python worker, and checked there against the library.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from seqforge.llm.text import read_table

BLANK = "▁"
_CACHED_PARTS = 1 << 20
_EDGE = "\ud800"  # a lone surrogate, which no text holds
_PARTS = re.compile(r" +[^ \n]*|[^ \n]+|\n")


def parts(text: str) -> list[str]:
    """``text`` behind a blank, cut before each run of blanks and around each line break; nothing for an empty text."""
    if not text:
        return []
    if "  " in text or text.startswith(" ") or BLANK in text:
        return _PARTS.findall(" " + text.replace(BLANK, " "))
    return (" " + text).replace(" ", _EDGE + " ").replace("\n", f"{_EDGE}\n{_EDGE}").split(_EDGE)


class PieceIds(dict):
    """Ids of text parts, as little-endian 32-bit integers."""

    def __init__(self, model: str):
        super().__init__()
        self.library = SentencePieceProcessor(model_file=model)
        self.ids, self.costs, self.bytes = {}, {}, {}
        for i in range(self.library.get_piece_size()):
            piece = self.library.id_to_piece(i)
            if self.library.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
            elif not (self.library.is_control(i) or self.library.is_unknown(i)):
                self.ids[piece], self.costs[piece] = i, -self.library.get_score(i)
        if len(self.bytes) < 256 or any(re.search(f"[^{BLANK}]{BLANK}|.\n|\n.", piece) for piece in self.ids):
            raise ValueError(f"{model} has no bytes for unknown characters, or pieces that go on behind a blank")
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        self.differing: set[str] = set()

    def merged(self, part: str) -> list[str]:
        """The pieces and single characters that ``part`` is merged to."""
        symbols, costs = list(part), self.costs
        before, after = list(range(-1, len(part) - 1)), list(range(1, len(part) + 1))
        agenda = [(costs[pair], left, left + 1, 2) for left, pair in enumerate(map("".join, zip(part, part[1:])))
                  if pair in costs]
        heapify(agenda)
        while agenda:
            _, left, right, size = heappop(agenda)
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != size:
                continue  # one of the two has been merged with another neighbour since
            symbols[left] += symbols[right]
            symbols[right] = ""
            after[left] = following = after[right]
            if following < len(symbols):
                before[following] = left
            for one, other in ((before[left], left), (left, following)):
                if one >= 0 and other < len(symbols) and (pair := symbols[one] + symbols[other]) in costs:
                    heappush(agenda, (costs[pair], one, other, len(pair)))
        return [symbol for symbol in symbols if symbol]

    def encoded(self, part: str) -> bytes:
        ids = []
        for symbol in self.merged(part.replace(" ", BLANK)):
            known = self.ids.get(symbol)
            ids += [known] if known is not None else [self.bytes[b] for b in symbol.encode()]
        return struct.pack(f"<{len(ids)}I", *ids)

    def learn(self, found: Iterable[str]) -> None:
        """Encode the parts not yet known, and note those that the library encodes differently."""
        if len(self) > _CACHED_PARTS:
            self.clear()
        new = {part: self.encoded(part) for part in found if part not in self}
        self.update(new)
        # The library puts a blank before every text, so parts without one are shown to it behind a line break.
        behind = self.encoded(" ") + self.encoded("\n")
        shown = {part: (part[1:], b"") if part.startswith(" ") else ("\n" + part, behind) for part in new if part != " "}
        answers = self.library.encode([text for text, _ in shown.values()], num_threads=1)
        self.differing.update(part for (part, (_, before)), ids in zip(shown.items(), answers)
                              if np.array(ids, "<u4").tobytes() != before + new[part])

    def encode(self, found: list[str]) -> bytes:
        return b"".join(map(self.__getitem__, found))


@lru_cache(maxsize=1)
def _piece_ids(model: str) -> PieceIds:
    return PieceIds(model)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, ids, decoded, agrees`` for every row of ``docs(doc_id, text)``.

    ``ids`` are the begin id, the text's and the end id, as little-endian 32-bit
    integers; ``decoded`` is what the library makes of them.  ``agrees`` tells
    whether the library encodes all parts of the text alike.  Null texts count as
    empty.
    """
    model = model or default_model()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _piece_ids(model)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                texts = [parts(text) for text in part["text"]]
                known.learn(set().union(*texts))
                ids = [known.begin + known.encode(text) + known.end for text in texts]
                decoded = known.library.decode([np.frombuffer(i, "<u4").tolist() for i in ids], num_threads=1)
                agrees = [not known.differing or known.differing.isdisjoint(text) for text in texts]
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "ids": ids, "decoded": decoded,
                                    "agrees": agrees}).astype({"doc_id": "Int64"})

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(encode, "doc_id long, ids binary, decoded string, agrees boolean"))


def encoding_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    return encode_texts(read_table(spark, base_dir, "documents")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "agrees")
