"""Byte-level BPE encoding and decoding of whole texts.

The split pattern cuts ordinary text into short pieces. A word of more than LEAF_BYTES that the
pattern may leave unsplit (an encoded blob, a run of letters) is encoded by tree concatenation:
its parts are encoded side by side in threads, and neighbours are joined by re-encoding a growing
window around the join until the window begins and ends with the tokens that both sides already
have there.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastack.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"

#: The split pattern of byte-level pre-tokenizers.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for the regex module, whose \s also takes the separators U+001C to U+001F.
PIECES = regex.compile(SPLIT_PATTERN.replace("\\s", r"\p{White_Space}").replace("\\S", r"\P{White_Space}"))
#: Pieces of more bytes than this are cut into parts of this size and joined again.
LEAF_BYTES = 4096
THREADS = 4


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCodec:
    """Encodes and decodes as the tokenizer file prescribes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec.get("pre_tokenizer") or {}
        if spec["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" or spec.get("normalizer"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        alphabet = _byte_alphabet()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab = spec["model"]["vocab"]
        merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: token ids do not follow the order of the merges")
        ranks = {bytes(alphabet[c] for c in t): i for t, i in vocab.items() if t not in self.added}
        self.core = tiktoken.Encoding(
            "byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=self.added
        )
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None

    def _encode_part(self, data: bytes) -> list[int]:
        return self.core._core_bpe.encode_single_piece(data)

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        size = 2
        while True:
            a, b = min(size, len(left)), min(size, len(right))
            window = self._encode_part(self.core.decode_bytes(left[-a:] + right[:b]))
            if (a == len(left) or window[0] == left[-a]) and (b == len(right) or window[-1] == right[b - 1]):
                return left[:-a] + window + right[b:]
            size *= 2

    def encode_unsplit(self, data: bytes, leaf: int = LEAF_BYTES) -> list[int]:
        """Token ids of a piece that no split pattern cuts."""
        if len(data) <= leaf:
            return self._encode_part(data)
        with ThreadPoolExecutor(THREADS) as pool:
            parts = list(pool.map(self._encode_part, (data[i : i + leaf] for i in range(0, len(data), leaf))))
            while len(parts) > 1:
                odd = parts[len(parts) & ~1 :]
                parts = list(pool.map(self._join, parts[0 : len(parts) & ~1 : 2], parts[1::2])) + odd
        return parts[0]

    def encode(self, text: str, leaf: int = LEAF_BYTES) -> list[int]:
        """Token ids of a whole text; the text of a special token gives that token."""
        if len(text) * 4 <= leaf or max(map(len, text.split()), default=0) * 4 <= leaf:
            if any(token in text for token in self.added):
                return self.core.encode(text, allowed_special="all")
            return self.core.encode_ordinary(text)
        ids: list[int] = []
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.added:
                ids.append(self.added[part])
            else:
                for piece in PIECES.findall(part):
                    ids += self.encode_unsplit(piece.encode(), leaf)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, special tokens included; bytes that are no UTF-8 give U+FFFD."""
        return self.core.decode_bytes(ids).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _codec(path: str) -> BytePairCodec:
    return BytePairCodec(path)


def _tokenizer_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def encode_texts(
    docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text. Null and empty texts give no tokens.

    `tokenizer` is the path of a tokenizer file that every executor can open; by default
    TOKENIZER_FILE in the folder that TOKENIZER_DIR names. Repeated rows are encoded each.
    """
    path = _tokenizer_path(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(path)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                ids = [codec.encode(text) for text in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_texts(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add to (doc_id, ids) the column `text` that the ids stand for; null ids give an empty text."""
    path = _tokenizer_path(tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(path)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                texts = [codec.decode(ids or []) for ids in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids array<int>, text string")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document."""
    decoded = decode_texts(encode_texts(read_table(spark, data_dir, "documents"), tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
