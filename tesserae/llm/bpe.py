"""Byte-level BPE tokenisation and its exact inverse.

The vocabulary is a rank file (one base64 token and its rank per line). It is read once
on the driver and sent to the tasks, so executors need no file. Decoding joins the bytes
of the tokens before they are read as UTF-8, so characters split over several tokens come
back whole.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.llm.workers import prepare_workers
from tesserae.sources.tables import read_table

# Texts are encoded in pieces of about this many characters, cut where no token can cross.
PIECE = 50_000
RANK_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary splits a text before merging: each match is encoded by itself.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Very long white space but for its last character: one match of that pattern, which takes a stack too deep to find it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_SPACE = re.compile(f"([{_SPACE}]{{1000,}})(?![^{_SPACE}])")


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, in the order of their ids."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    return sorted(ranks, key=ranks.get)


def pieces(text: str, size: int = PIECE) -> Iterator[tuple[int, str]]:
    """Cut a long text before single blanks that follow a visible character; yields (start, piece)."""
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield start, text[start:cut]
        start = cut
    yield start, text[start:]


def encode(df: DataFrame, tokens: list[bytes], text: str = "text", ids: str = "ids",
           offsets: str | None = None) -> DataFrame:
    """Add the token ids of every whole text, as ``array<int>``.

    With ``offsets``, that column holds the character position where each token starts.
    Strings that look like special tokens are ordinary text. A null or empty text has no
    tokens. Columns of the same names are replaced.
    """
    prepare_workers(df.sparkSession, __name__)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from tiktoken import Encoding

        ranks = {t: i for i, t in enumerate(tokens)}
        by_match, whole = (Encoding("ranks", pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (SPLIT, "(?s:.+)"))
        sizes = np.array([len(t) for t in tokens])
        for texts in batches:
            lengths, found, starts = [0], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
            for text_ in texts:
                n = 0
                for at, piece in pieces(text_.as_py() or ""):
                    parts = LONG_SPACE.split(piece)
                    found.append(np.array([i for k, part in enumerate(parts) for i in (whole if k % 2 else by_match).encode_ordinary(part)],
                                          np.int32))
                    n += len(found[-1])
                    if offsets:
                        # A character starts at each byte that doesn't continue one.
                        character = np.cumsum(np.frombuffer(piece.encode(), np.uint8) & 0xC0 != 0x80) - 1
                        size = sizes[found[-1]]
                        starts.append((at + character[np.cumsum(size) - size]).astype(np.int32))
                lengths.append(n)
            ends = pa.array(np.cumsum(lengths), pa.int32())
            columns = [pa.ListArray.from_arrays(ends, np.concatenate(x)) for x in ([found, starts] if offsets else [found])]
            yield pa.StructArray.from_arrays(columns, ["ids", "starts"][: len(columns)])

    kind = "ids array<int>" + (", starts array<int>" if offsets else "")
    encoder = F.arrow_udf(run, f"struct<{kind.replace('ids ', 'ids: ').replace('starts ', 'starts: ')}>",
                          F.ArrowUDFType.SCALAR_ITER)
    df = df.withColumn("__encoded", encoder(F.col(text)))
    df = df.withColumn(ids, F.col("__encoded.ids"))
    return (df.withColumn(offsets, F.col("__encoded.starts")) if offsets else df).drop("__encoded")


def decode(df: DataFrame, tokens: list[bytes], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the ids stand for, as ``binary``; null ids give null."""
    prepare_workers(df.sparkSession, __name__)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield pa.array([None if x.values is None else b"".join(map(tokens.__getitem__, x.values.to_numpy().tolist()))
                            for x in lists], pa.binary())

    return df.withColumn(decoded, F.arrow_udf(run, "binary", F.ArrowUDFType.SCALAR_ITER)(F.col(ids)))


def with_digests(encoded: DataFrame) -> DataFrame:
    """Token count and SHA-256 of the ids (decimal, joined by blanks) and of the decoded bytes."""
    return encoded.withColumns({
        "n_tokens": F.size("ids").cast("long"),
        "ids_sha256": F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256),
        "decoded_sha256": F.sha2(F.col("decoded"), 256)})


def tokenized_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return the digests of both."""
    tokens = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return (with_digests(decode(encode(docs, tokens), tokens))
            .select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256"))
