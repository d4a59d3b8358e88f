"""Token ids of documents, by the vocabulary files of public tokenizers."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_OF_TEXT = "<|endoftext|>"
# How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A stretch without a change between blank and other characters, too long for the splitter of the rank files.
LONG_RUN = re.compile(r"(?<!\S)\S{4096}|(?<!\s)\s{4096}")


def default_vocabulary() -> str:
    """Path of the byte-level BPE ranks in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a ``.tiktoken`` rank file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@lru_cache(maxsize=4)
def load_encoder(path: str, read_special: bool = True) -> Callable[[str], list[int]]:
    """A function from a text to its ids.

    ``path`` is a ``.tiktoken`` rank file or a ``.json`` tokenizer.  The
    end-of-text string inside a text becomes its special id, or ordinary
    text if ``read_special`` is false.  Rank files are several times faster,
    but fail or take quadratic time on very long runs of blanks, letters or
    digits.  Texts with such runs go to the ``.json`` tokenizer of the same
    name, which must lie beside the rank file and gives the same ids.
    """
    if path.endswith(".json"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = not read_special
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids

    import tiktoken

    ranks = read_ranks(path)
    encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})

    def encode(text: str) -> list[int]:
        if LONG_RUN.search(text):
            return load_encoder(os.path.splitext(path)[0] + ".json", read_special)(text)
        if read_special and END_OF_TEXT in text:
            return encoding.encode(text, allowed_special="all")
        return encoding.encode_ordinary(text)

    return encode


def tokenize(docs: DataFrame, vocabulary: str, max_length: int, terminator: int, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Token ids of every document, followed by ``terminator``, in pieces of at most ``max_length``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it),
    ``length`` and ``ids``, little-endian unsigned 32-bit numbers.  Only
    longer documents are cut; their first piece takes what is left over, so
    all others are full.  A null text counts as empty.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(vocabulary)
        for batch in batches:
            for part in range(0, batch.num_rows, 256):
                rows = []
                some = batch.slice(part, 256)
                for doc_id, text in zip(some.column(0).to_pylist(), some.column(1), strict=True):
                    ids = np.array([*encode(text.as_py() or ""), terminator], "<u4")
                    first = len(ids) % max_length or max_length
                    starts = [0, *range(first, len(ids), max_length)]
                    rows += [(doc_id, piece, a, b - a, ids[a:b].tobytes())
                             for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in
                     zip(zip(*rows, strict=True), [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()], strict=True)],
                    ["doc_id", "piece", "start", "length", "ids"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(compute, "doc_id long, piece int, start long, length long, ids binary"))
