"""Token ids in fixed-width bit-packed blocks, in a given order, with offsets for random access.

Each id takes the fewest bits that hold the vocabulary, lowest bit first. A
block is a row of a Parquet table: the packed ids of consecutive documents,
their ids and lengths, and the block's place (``part``, ``block``). ``starts``
gives every block's first position in the whole corpus, so any range of ids can
be found by its block and unpacked with numpy.

Defined results: null and empty texts give the end id alone; rows are ordered
by document id (nulls first), then text, unless the caller gives another order;
repeated rows are all kept.
"""

from __future__ import annotations

import functools
import json
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cobuy.llm.tables import table
from cobuy.workspace import run_dir

BLOCK_IDS = 65_536
CACHED_WORDS = 1_000_000

#: How byte-level BPE vocabularies of this kind cut a text before merging.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: What a tokenizer file calls these rules.
PIECE_RULES = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


def pack(ids: np.ndarray, bits: int) -> bytes:
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    return np.packbits((ids[:, None] >> np.arange(bits, dtype=np.uint32)) & 1, bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, n: int, start: int = 0) -> np.ndarray:
    """``n`` ids from the id numbered ``start`` of a packed block."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", n, start * bits // 8).astype(np.uint32)
    first = start * bits
    raw = np.frombuffer(packed, np.uint8)[first // 8 : -(-(first + n * bits) // 8)]
    cells = np.unpackbits(raw, bitorder="little")[first % 8 :][: n * bits].reshape(n, bits)
    return (cells.astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)


def byte_letters() -> str:
    """The letter that stands for each byte: printable ones for themselves, the others from 256 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in own else next(others)) for b in range(256))


def encodes_by_piece(tokenizer: Tokenizer) -> bool:
    """Whether a tokenizer cuts texts as :data:`PIECES` does, changes nothing before that, and always merges alike."""
    rules = json.loads(tokenizer.to_str())
    cut, model = rules["pre_tokenizer"] or {}, rules["model"]
    return rules["normalizer"] is None and PIECE_RULES.items() <= cut.items() and model["type"] == "BPE" and not model["dropout"]


class Encoder:
    """Encodes whole texts, asking the tokenizer for each distinct word once.

    Tokens never span the space between two words, so a text's ids are its
    words' ids in a row. Texts with runs of white space beside a word, or with a
    special token's string, are encoded as a whole; so is every text if the
    tokenizer has other rules.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_piece, self.model = encodes_by_piece(self.tokenizer), self.tokenizer.model
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = byte_letters()
        self.words: dict[str, bytes | None] = {}
        self.pieces: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def piece(self, piece: str) -> bytes:
        if (ids := self.pieces.get(piece)) is None:
            letters = piece.encode().decode("latin-1").translate(self.letters)
            tokens = self.model.tokenize(letters)
            ids = self.pieces[piece] = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        return ids

    def word(self, word: str) -> bytes | None:
        """Ids of a space and the word; None if the word can't be taken apart from its neighbours."""
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        if not word.isprintable():  # line breaks and control characters: the tokenizer's own rules decide
            return self.whole(" " + word)
        if word.isalpha():
            return self.piece(" " + word)
        return b"".join(map(self.piece, PIECES.findall(" " + word)))

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if not self.by_piece:
            return self.whole(text)
        first, *rest = text.split(" ")
        if not first or first[-1].isspace() or any(s in text for s in self.special):
            return self.whole(text)
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
            self.pieces.clear()
        known = self.words
        for w in rest:
            if w not in known:
                known[w] = self.word(w)
        try:
            return b"".join([self.whole(first), *map(known.__getitem__, rest)])
        except TypeError:  # a word that has white space beside it
            return self.whole(text)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


BLOCK = pa.schema(
    [("part", pa.int32()), ("block", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("packed", pa.binary())]
)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, order: list[Column] | None = None) -> None:
    """Encode ``docs`` (doc_id, text), each closed by ``end_id``, into the new folder ``path``, sorted by ``order``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, end, number = encoder(tokenizer_path), np.array([end_id], "<u4").tobytes(), 0
        ids, lengths, coded, size, part = [], [], [], 0, 0

        def block() -> pa.RecordBatch:
            row = {"part": part, "block": number, "n_ids": size, "doc_ids": ids, "lengths": lengths, "packed": pack(np.frombuffer(b"".join(coded), "<u4"), enc.bits)}
            return pa.RecordBatch.from_pylist([row], BLOCK)

        for batch in batches:
            for doc_id, text, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                coded.append(enc.encode(text) + end)
                ids.append(doc_id)
                lengths.append(len(coded[-1]) // 4)
                size += lengths[-1]
                if size >= BLOCK_IDS:
                    yield block()
                    ids, lengths, coded, size, number = [], [], [], 0, number + 1
        if ids:
            yield block()

    places = {f"place_{n}": column for n, column in enumerate(order or [])}
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *[c.alias(n) for n, c in places.items()])
    ordered = rows.repartitionByRange(*(places or ["doc_id", F.xxhash64("text")])).sortWithinPartitions(*(places or ["doc_id", "text"]))
    ordered = ordered.select("doc_id", "text", F.spark_partition_id().alias("part"))
    schema = "part int, block long, n_ids long, doc_ids array<long>, lengths array<long>, packed binary"
    ordered.mapInArrow(run, schema).write.parquet(f"{path}/blocks")
    blocks = docs.sparkSession.read.parquet(f"{path}/blocks").select("part", "block", "n_ids")
    before = lambda w: F.coalesce(F.sum("n_ids").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select("part", before(Window.orderBy("part")).alias("part_start"))
    inner = blocks.withColumn("inner_start", before(Window.partitionBy("part").orderBy("block")))
    inner.join(parts, "part").select("part", "block", (F.col("part_start") + F.col("inner_start")).alias("start")).write.parquet(f"{path}/starts")


def read_token_files(spark: SparkSession, path: str, bits: int) -> DataFrame:
    """Every document from the files: its first position, number of ids and their CRC-32."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["packed"], bits, row["n_ids"]).astype("<u4")
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(begins, ends, strict=True)]
                columns = [row["doc_ids"], begins + row["start"], row["lengths"], sums]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    blocks = spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/starts"), ["part", "block"])
    return blocks.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None, end_id: int = 2, order: list[Column] | None = None) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and list what the files hold.

    ``order`` has the columns to sort by; without it, documents are in the order of their ids.
    """
    tokenizer_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = run_dir(docs.sparkSession, "token_files")
    write_token_files(docs, path, tokenizer_path, end_id, order)
    return read_token_files(docs.sparkSession, path, encoder(tokenizer_path).bits)


def tokenized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return encode_documents(table(spark, source_dir, "documents"))
