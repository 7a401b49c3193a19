"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A chunk is encoded with the offsets of its tokens. Two neighbours are spliced
at a place in their overlap where both begin a token and which no token can
span: a space after a character that is not one. That this holds is proven once
per vocabulary (no piece has a space after another character). If an overlap
has no such place it is widened, up to the whole rest of the text, so counts
always equal those of the text encoded at once.

Defined results: null and empty texts have no tokens.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm.tables import map_texts, table

CHUNK = 20_000
OVERLAP = 500
SPACE_MARK = "▁"


@functools.lru_cache(maxsize=2)
def load_model(path: str) -> tuple[sentencepiece.SentencePieceProcessor, bool]:
    """The processor, and whether its vocabulary proves the splice rule."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    inner_space = re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}")
    return model, not any(inner_space.search(model.id_to_piece(i)) for i in range(model.get_piece_size()))


def token_starts(model: sentencepiece.SentencePieceProcessor, text: str) -> list[int]:
    """Characters at which tokens begin; the model itself counts bytes."""
    starts = np.array([p.begin for p in model.encode(text, return_type="proto").pieces], np.int64)
    first_bytes = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
    return (np.append(np.cumsum(first_bytes) - 1, len(text))[starts]).tolist()


def count_in_chunks(model: sentencepiece.SentencePieceProcessor, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    total, at, left = 0, 0, token_starts(model, text[:chunk])
    end = min(chunk, len(text))  # left: token starts of the chunk that ends here, those from `at` on are not counted yet
    while end < len(text):
        width, splice = overlap, None
        while splice is None:
            # The model puts a space before what it is given, which here stands for the one at the last splice.
            first = at + 1 if at else 0
            begin = max(first, end - width)
            stop = min(len(text), begin + max(chunk, 2 * width))
            right = [begin + x for x in token_starts(model, text[begin:stop])]
            common = set(left).intersection(right)
            places = (b for b in range(begin + 1, end) if text[b] == " " and text[b - 1] not in (" ", SPACE_MARK))
            splice = next((b for b in places if b in common), None)
            if splice is None and begin == first:
                if stop == len(text):
                    return total + sum(x >= at for x in right)
                chunk *= 2
            width *= 2
        total += sum(at <= x < splice for x in left)
        at, end, left = splice, stop, right
    return total + sum(x >= at for x in left)


def count_tokens(texts: list[str | None], model_path: str) -> list[int]:
    model, provable = load_model(model_path)
    short = [i for i, t in enumerate(texts) if t and (len(t) <= CHUNK or not provable)]
    counts = [0] * len(texts)
    for at in range(0, len(short), 200):
        some = short[at : at + 200]
        for i, ids in zip(some, model.encode([texts[i] for i in some], num_threads=1), strict=True):
            counts[i] = len(ids)
    for i, t in enumerate(texts):
        if t and len(t) > CHUNK and provable:
            counts[i] = count_in_chunks(model, t)
    return counts


def token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``."""

    def measure(texts: list[str | None]) -> list[tuple]:
        sizes = [len((t or "").encode()) for t in texts]
        return list(zip(sizes, count_tokens(texts, model_path), strict=True))

    return map_texts(docs, measure, ["n_bytes", "n_tokens"])


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None, limit: int = 4096) -> DataFrame:
    """Token counts of all documents and whether they exceed a model's context of ``limit`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(table(spark, source_dir, "documents"), path).withColumn("over_limit", F.col("n_tokens") > limit)
