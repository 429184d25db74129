"""Token ids in files that give short documents back without reading the rest.

All documents share one zstandard dictionary, trained on ids as they are stored, and each is compressed by itself.
A file holds the compressed documents in ascending doc_id order and then an index, each followed by a line feed:

- index: JSON with ``dictionary`` (SHA-256 of the dictionary), ``width`` (bytes per id, little-endian), and for each
  document its id, offset, compressed length and number of ids;
- trailer: the index's length in 16 hexadecimal digits.

The dictionary lies beside the files. The texts are encoded by a byte-pair vocabulary file.
"""

from __future__ import annotations

import functools
import hashlib
import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from propensio.llm.bpe import byte_letters
from propensio.llm.storage import read_bytes, stored, write_bytes

#: The dictionary is trained on this many documents, chosen by a hash of their ids, and the first ids of each.
SAMPLE_DOCUMENTS, SAMPLE_IDS = 1000, 4096
DICTIONARY_BYTES = 1 << 16
LEVEL = 3
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Encoder:
    """Ids of a text by a byte-level vocabulary file, special tokens in it included."""

    def __init__(self, definition: str):
        file = json.loads(definition)
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in file["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        ranks = {t: i for t, i in ranks.items() if i not in self.special.values()}
        self.whole = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        self.width = 2 if max([*ranks.values(), *self.special.values()]) < 1 << 16 else 4

    def encode(self, text: str) -> bytes:
        """Little-endian ids."""
        return self.whole.encode_to_numpy(text, allowed_special="all").astype(f"<u{self.width}").tobytes()


@functools.lru_cache(1)
def encoder(definition: str) -> Encoder:
    return Encoder(definition)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary of the samples, or their last bytes where there is too little to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:].ljust(8, b"\0")


def _file(rows: Iterator[tuple[int, bytes, int]], dictionary: str, width: int) -> Iterator[bytes]:
    """The parts of a file, without the line feed after each."""
    index, offset = [], 0
    for doc_id, frame, n in rows:
        yield frame
        index.append((doc_id, offset, len(frame), n))
        offset += len(frame) + 1
    if index:
        closing = json.dumps({"dictionary": dictionary, "width": width, "documents": index}).encode()
        yield closing
        yield b"%016x" % len(closing)


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, data: bytes, dictionary: bytes):
        length = int(data[-17:-1], 16)
        self.data, self.index = data, json.loads(data[-18 - length : -18])
        if self.index["dictionary"] != hashlib.sha256(dictionary).hexdigest():
            raise ValueError("the file was written with another dictionary")
        self.frames = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        self.documents = self.index["documents"]

    def ids(self, number: int) -> np.ndarray:
        """Ids of the file's document with this number, read from its own bytes alone."""
        _, offset, length, n = self.documents[number]
        plain = self.frames.decompress(self.data[offset : offset + length], max_output_size=n * self.index["width"])
        return np.frombuffer(plain, f"<u{self.index['width']}").astype("<u4")


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> bytes:
    """Encode every whole text, append ``end_id``, and write the ids to files at ``path``; returns the dictionary.

    Files hold consecutive ranges of doc_id. Null and empty texts hold the end id alone. Rows that share a
    doc_id are kept, one after the other.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    own, end = encoder(definition.value), np.array([end_id])
    end = end.astype(f"<u{own.width}").tobytes()
    kind = docs.schema["doc_id"].dataType.simpleString()
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    start = F.substring("text", 1, 8 * SAMPLE_IDS).alias("text")
    sample = docs.select("doc_id", start).join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select("text").collect()
    dictionary = train_dictionary([own.encode(r.text or "")[: SAMPLE_IDS * own.width] + end for r in sample])
    shared, name, width = spark.sparkContext.broadcast(dictionary), hashlib.sha256(dictionary).hexdigest(), own.width

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, pack = encoder(definition.value), zstandard.ZstdCompressor(LEVEL, zstandard.ZstdCompressionDict(shared.value))
        for batch in batches:
            plain = [own.encode(t or "") + end for t in batch["text"]]
            sizes = [len(p) // own.width for p in plain]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "frame": [pack.compress(p) for p in plain], "n": sizes})

    def files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for b in batches for r in zip(b["doc_id"].tolist(), b["frame"], b["n"].tolist()))
        for part in _file(rows, name, width):
            yield pd.DataFrame({"part": [part]})

    frames = stored(docs.select("doc_id", "text").mapInPandas(compress, f"doc_id {kind}, frame binary, n long"), "frames")
    ordered = frames.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_bytes(ordered.mapInPandas(files, "part binary"), path, b"\n")
    return dictionary


def read_tokens(spark: SparkSession, path: str, dictionary: bytes, ids: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is the unsigned CRC-32 of the
    document's ids as little-endian 32-bit integers. With ``ids`` false the ids themselves stay null.
    """
    shared = spark.sparkContext.broadcast(dictionary)

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, data in zip(batch["path"], batch["content"]):
                if not data:
                    continue
                tokens, rows, start = TokenFile(data, shared.value), [], 0
                for i, (doc_id, _, _, n) in enumerate(tokens.documents):
                    own = tokens.ids(i)
                    rows.append((file, i, doc_id, start, n, zlib.crc32(own.tobytes()), own if ids else None))
                    start += n
                    if len(rows) >= 500 or i + 1 == len(tokens.documents):
                        yield pd.DataFrame(rows, columns=["file", "number", "doc_id", "within", "n_tokens", "ids_crc32", "ids"])
                        rows = []

    schema = "file string, number long, doc_id long, within long, n_tokens long, ids_crc32 long, ids array<long>"
    read = stored(read_bytes(spark, path).mapInPandas(of, schema), "tokens-read")
    before = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = read.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n"))
    offsets = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    start = (F.col("offset") + F.col("within")).alias("start")
    return read.join(offsets, "file").select("doc_id", start, "n_tokens", "ids_crc32", "ids")
