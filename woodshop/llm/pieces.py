"""SentencePiece encoding and decoding of whole texts, many words at once.

A byte-pair model's pieces never hold a blank behind another character, so a
text is encoded word by word, each with the blanks before it. Distinct words of
equal length advance together: numpy looks neighbouring pieces up in the sorted
keys of all pairs that form a piece, and the best pair of each word is merged.
Characters without a piece become their bytes. The ids equal those of the
SentencePiece library, and decoding gives every text back as it was, except that
the mark U+2581, which stands for a blank in pieces, comes back as a blank.

Null texts have null ids; an empty text has none.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from woodshop.llm.merges import Merges

BLANK = "▁"
CACHED_WORDS = 400_000
TEXTS_AT_ONCE = 256
_WORDS = re.compile(" *[^ ]+| +$")

_models: dict[str, Pieces] = {}


class Pieces:
    """A byte-pair SentencePiece model with byte pieces for rare characters."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.written = [b""] * size
        for piece, i in self.ids.items():
            self.written[i] = piece.replace(BLANK, " ").encode()
        for b, i in enumerate(self.bytes):
            self.written[i] = bytes([b])
        rank = {i: k for k, i in enumerate(sorted(plain, key=lambda i: -model.get_score(i)))}
        pairs = [
            (self.ids[piece[:k]], self.ids[piece[k:]], i, rank[i])
            for piece, i in self.ids.items()
            for k in range(1, len(piece))
            if piece[:k] in self.ids and piece[k:] in self.ids
        ]
        self.merges = Merges(*zip(*pairs, strict=True))
        self.symbols: dict[str, list[int]] = {}
        self.known: dict[str, bytes] = {}

    def _symbols(self, character: str) -> list[int]:
        if character not in self.symbols:
            piece = self.ids.get(BLANK if character == " " else character)
            self.symbols[character] = [self.bytes[b] for b in character.encode()] if piece is None else [piece]
        return self.symbols[character]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids as little-endian unsigned 32-bit numbers."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        split = [_WORDS.findall(" " + text) if text else [] for text in texts]
        new = list(set().union(*split).difference(self.known))
        rows = [[i for character in word for i in self._symbols(character)] for word in new]
        flat = np.array([i for row in rows for i in row], np.uint32)
        ids, sizes = self.merges.apply(flat, np.array([len(row) for row in rows], np.int64))
        data, ends = ids.astype("<u4").tobytes(), np.cumsum(4 * sizes).tolist()
        self.known.update(zip(new, (data[a:b] for a, b in zip([0, *ends], ends)), strict=True))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        text = b"".join(map(self.written.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text[1:].decode()  # without the blank that encoding puts first


def _model(path: str) -> Pieces:
    if path not in _models:
        _models[path] = Pieces(path)
    return _models[path]


def _mapped(docs: DataFrame, id_col: str, column: str, kind: str, name: str, function) -> DataFrame:
    """`doc_id` and the column `name` that `function` makes of lists of values."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(column))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def work(batches):
        import pyarrow as pa

        for whole in batches:
            for i in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(i, TEXTS_AT_ONCE)
                values = function(batch.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(values, pa.binary() if kind == "binary" else pa.string())], ["doc_id", name]
                )

    return rows.mapInArrow(work, f"doc_id {id_type}, {name} {kind}")


def encode(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id` and `ids` (binary, little-endian unsigned 32-bit)."""

    def ids(texts):
        found = _model(model).encode([t or "" for t in texts])
        return [None if t is None else x for t, x in zip(texts, found, strict=True)]

    return _mapped(docs, id_col, text_col, "binary", "ids", ids)


def decode(encoded: DataFrame, model: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """`doc_id` and `text`."""

    def texts(rows):
        return [None if x is None else _model(model).decode(x) for x in rows]

    return _mapped(encoded, id_col, ids_col, "string", "text", texts)
