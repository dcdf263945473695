"""SentencePiece BPE: exact encoding by backtracking over longest matches, and decoding.

A sequence of pieces is what byte-pair merging yields exactly when each two neighbours
are. So a text is cut greedily into its longest pieces, and a piece that doesn't go
with its left neighbour gives way to a shorter one.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderlens.llm.storage import read_table
from orderlens.llm.wordcodes import text_chunks

MODEL_FILE = "piece_bpe_32k.model"

CACHED_PARTS = 400_000
"""A task remembers so many parts of texts; it then starts anew, so memory stays bounded."""
CACHED_LENGTH = 64


@dataclass
class Pieces:
    """The pieces of a BPE model, with the merges that make them."""

    ids: dict[str, int]
    """Pieces that merging can make, single characters included."""
    ranks: dict[str, int]
    """Place of each piece in the order of merges."""
    parts: dict[str, tuple[str, str]]
    """The two pieces whose merge makes a piece."""
    byte_ids: list[int]
    """Pieces for the bytes of characters that the model lacks."""
    shorter: dict[str, str] = field(default_factory=dict)
    """The longest piece that a piece begins with."""


def load_pieces(model: bytes) -> Pieces:
    """Read a BPE model with byte fallback; others are refused."""
    library = SentencePieceProcessor(model_proto=model)
    every = range(library.get_piece_size())
    bytes_of = {library.id_to_piece(i): i for i in every if library.is_byte(i)}
    if len(bytes_of) != 256:
        raise ValueError("The model has no byte fallback")
    special = lambda i: library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i)
    ids = {library.id_to_piece(i): i for i in every if not special(i)}
    order = sorted(ids, key=lambda piece: (-library.get_score(ids[piece]), ids[piece]))
    ranks = {piece: rank for rank, piece in enumerate(order)}
    parts = {piece: merges[-1] for piece in ids if len(piece) > 1 and len((merges := merge_all(piece, ranks))) == len(piece) - 1}
    made = {piece: i for piece, i in ids.items() if len(piece) == 1 or piece in parts}
    pieces = Pieces(made, ranks, parts, [bytes_of[f"<0x{b:02X}>"] for b in range(256)])
    for piece in made:
        ends = (piece[:n] for n in range(len(piece) - 1, 0, -1))
        pieces.shorter[piece] = next((start for start in ends if start in made), "")
    return pieces


def merge_all(text: str, ranks: dict[str, int]) -> list[tuple[str, str]]:
    """Merge the characters of a short text, the lowest rank first, and list the merges."""
    symbols, merges = list(text), []
    while True:
        ranked = [(ranks[a + b], at) for at, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in ranks]
        if not ranked:
            return merges
        at = min(ranked)[1]
        merges.append((symbols[at], symbols[at + 1]))
        symbols[at : at + 2] = ["".join(merges[-1])]


class PieceEncoder:
    """Encodes texts; one per task, as it remembers parts of texts and pairs of pieces."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        self.matches = ahocorasick.Automaton()
        for piece in pieces.ids:
            self.matches.add_word(piece, piece)
        self.matches.make_automaton()
        self.known: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        letters = np.array(sorted({ord(c) for piece in pieces.ranks for c in piece}), np.uint32)
        self.places = np.zeros(0x110000, np.uint16)
        self.places[letters] = np.arange(1, len(letters) + 1)
        self.joined = np.zeros((len(letters) + 1, len(letters) + 1), bool)
        """Whether some piece holds two characters side by side. Nothing merges across others."""
        for piece in pieces.ranks:
            at = self.places[np.frombuffer(piece.encode("utf-32-le"), np.uint32)]
            self.joined[at[:-1], at[1:]] = True

    def encode(self, text: str) -> bytes:
        """Ids of a normalised text as little-endian 32-bit integers."""
        at = self.places[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        cuts = [0, *(np.flatnonzero(~self.joined[at[:-1], at[1:]]) + 1).tolist(), len(text)]
        known, out = self.known, []
        for first, last in zip(cuts, cuts[1:]):
            part = text[first:last]
            ids = known.get(part)
            if ids is None:
                ids = self._encode_part(part)
                if len(part) <= CACHED_LENGTH:
                    if len(known) >= CACHED_PARTS:
                        known.clear()
                    known[part] = ids
            out.append(ids)
        return b"".join(out)

    def _encode_part(self, part: str) -> bytes:
        ids = self.pieces.ids
        if len(part) == 1 and part not in ids:
            found = [self.pieces.byte_ids[b] for b in part.encode()]
        else:
            found = [ids[piece] for piece in self.cut(part)]
        return struct.pack(f"<{len(found)}I", *found)

    def cut(self, part: str) -> list[str]:
        """The pieces of a run of known characters.

        A position that failed once is marked, so no work is done twice and the time
        grows in proportion to the length.
        """
        longest = [""] * len(part)
        for end, piece in self.matches.iter(part):
            start = end + 1 - len(piece)
            if len(piece) > len(longest[start]):
                longest[start] = piece
        shorter, goes = self.pieces.shorter, self._goes_with
        failed, chosen, at = bytearray(len(part) + 1), [], 0
        piece = longest[0]
        while True:
            while piece and (failed[at + len(piece)] or (chosen and not goes(chosen[-1], piece))):
                piece = shorter[piece]
            if piece:
                chosen.append(piece)
                at += len(piece)
                if at == len(part):
                    return chosen
                piece = longest[at]
            else:
                failed[at] = 1
                piece = chosen.pop()
                at -= len(piece)

    def _goes_with(self, left: str, right: str) -> bool:
        found = self.pairs.get((left, right))
        if found is None:
            if len(self.pairs) >= CACHED_PARTS:
                self.pairs.clear()
            found = self.pairs[left, right] = self._stay_apart(left, right)
        return found

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging `left + right` ends with these two pieces.

        The merges that made them are taken back, the latest first. The pieces at the
        border must never merge with each other before the next merge of either. Of
        equal merges the left one comes first.
        """
        ranks, parts = self.pieces.ranks, self.pieces.parts
        latest = len(ranks)
        while True:
            if ranks.get(left + right, latest) < latest:
                return False
            left_rank = ranks[left] if left in parts else -1
            right_rank = ranks[right] if right in parts else -1
            if left_rank < 0 and right_rank < 0:
                return True
            if left_rank > right_rank:
                latest, left = left_rank, parts[left][1]
            else:
                latest, right = right_rank + 1, parts[right][0]


def model_path() -> str:
    """The model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_texts(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text exactly as the SentencePiece library does, and decode it again.

    `model_file` is a BPE model with byte fallback, read on the driver; it defaults to
    `model_path()`. Begin and end ids are added. Texts are cut where no piece spans two
    characters, and each different part is encoded once in a task.

    Returns one row per document: the id, `ids` (little-endian 32-bit integers, as
    training shards hold them) and `decoded`. A null text reads as empty. Rows that
    repeat an id are encoded one by one. Other columns are ignored.
    """
    with open(model_file or model_path(), "rb") as file:
        model = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((model, load_pieces(model)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, pieces = shared.value
        library, encoder = SentencePieceProcessor(model_proto=model), PieceEncoder(pieces)
        begin, end = (struct.pack("<I", i) for i in (library.bos_id(), library.eos_id()))
        for batch in batches:
            for first, last in text_chunks(batch.column("text")):
                texts = [library.normalize(t) for t in batch.column("text").slice(first, last - first).to_pylist()]
                ids = [begin + (encoder.encode(t) if t else b"") + end for t in texts]
                decoded = [library.decode(np.frombuffer(i, "<u4").tolist()) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, last - first), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    ["id", "ids", "decoded"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.mapInArrow(encode, f"id {kind}, ids binary, decoded string").withColumnRenamed("id", id_col)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the encoded and the decoded text of every document."""
    return encode_texts(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
