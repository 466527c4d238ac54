"""Token ids in raw binary files with an index for access by key in constant time.

A shard is two files. ``*.ids`` holds the ids of its documents one after
another as little-endian unsigned integers, of 16 bits if the vocabulary fits and
else of 32. ``*.npz`` holds the index: a
minimal perfect hash sends each of the shard's n distinct keys to a slot of its own
from 0 to n-1, where a fingerprint tells known keys from foreign ones and a row number
leads to the document's place in the ids. Shards follow each other in key order.
"""

from __future__ import annotations

import io
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import documents, stored
from strata.llm.tokens import encoder
from strata.session import work_path

END_ID = 2


def mixed(keys: np.ndarray, turn: int) -> np.ndarray:
    """A different, well-spread 64-bit hash of integer keys for each turn."""
    x = keys.astype(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (turn + 1)) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Distinct integer keys to 0..n-1.

    Keys that are alone in their cell of a bit field are settled; the others try
    again in the next, smaller field. A key's slot is the number of settled cells before its own.
    """

    def __init__(self, fields: list[np.ndarray]):
        self.fields = fields
        self.starts = np.cumsum([0] + [int(f.sum()) for f in fields])
        self.ranks = [np.cumsum(f) - 1 for f in fields]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        fields = []
        while len(keys):
            cell = mixed(keys, len(fields)) % np.uint64(2 * len(keys))
            held = np.bincount(cell.astype(np.int64), minlength=2 * len(keys))
            fields.append(held == 1)
            keys = keys[held[cell.astype(np.int64)] > 1]
        return cls(fields)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1, or some slot, for a key that was not indexed."""
        out, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for turn, field in enumerate(self.fields):
            cell = (mixed(keys[open_], turn) % np.uint64(len(field))).astype(np.int64)
            hit = field[cell]
            out[open_[hit]] = self.starts[turn] + self.ranks[turn][cell[hit]]
            open_ = open_[~hit]
        return out


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, 1000) >> np.uint64(32)).astype(np.uint32)


class Shard:
    """Reads one shard."""

    def __init__(self, path: str):
        self.files, self.path = fs.FileSystem.from_uri(path)
        with self.files.open_input_file(self.path + ".npz") as f, np.load(io.BytesIO(f.read())) as index:
            fields = np.unpackbits(index["cells"])
            self.hash = PerfectHash([x[:n].astype(bool) for x, n in zip(
                np.split(fields, np.cumsum((index["widths"] + 7) // 8 * 8)), index["widths"])])
            self.fingerprints, self.first, self.ends = index["fingerprints"], index["first"], index["ends"]
            self.keys, self.named, self.id_bytes = index["keys"], index["named"], int(index["id_bytes"])
        self.ids = self.files.open_input_file(self.path + ".ids")

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """First row of each key's documents; -1 for keys that are not here."""
        if not len(self.fingerprints):
            return np.full(len(keys), -1)
        slots = self.hash.slots(keys)
        return np.where((slots >= 0) & (self.fingerprints[slots] == fingerprint(keys)), self.first[slots], -1)

    def row(self, row: int) -> np.ndarray:
        """The ids of one document, as 32-bit integers."""
        start = int(self.ends[row - 1]) if row else 0
        found = self.ids.read_at(self.id_bytes * (int(self.ends[row]) - start), self.id_bytes * start)
        return np.frombuffer(found, f"<u{self.id_bytes}").astype("<u4")

    def get(self, key: int) -> list[np.ndarray]:
        """The ids of each document with this key; none for an unknown key."""
        row, out = int(self.rows(np.array([key]))[0]), []
        while 0 <= row < len(self.keys) and self.named[row] and self.keys[row] == key:
            out.append(self.row(row))
            row += 1
        return out


def index_file(keys: np.ndarray, named: np.ndarray, lengths: np.ndarray, id_bytes: int) -> bytes:
    """The index of documents sorted by key; those without a key have rows but no slot."""
    distinct, first = np.unique(keys[named], return_index=True)
    first = np.flatnonzero(named)[first] if len(distinct) else first
    table = PerfectHash.of(distinct)
    slots = table.slots(distinct)
    prints, rows = np.zeros(len(distinct), np.uint32), np.zeros(len(distinct), np.int64)
    prints[slots], rows[slots] = fingerprint(distinct), first
    packed = [np.packbits(f) for f in table.fields]
    out = io.BytesIO()
    np.savez(out, cells=np.concatenate(packed) if packed else np.zeros(0, np.uint8),
             widths=np.array([len(f) for f in table.fields], np.int64), fingerprints=prints, first=rows,
             ends=np.cumsum(lengths), keys=keys, named=named, id_bytes=id_bytes)
    return out.getvalue()


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, key: str = "doc_id", text: str = "text",
                      end_id: int = END_ID) -> DataFrame:
    """Write the ids of all texts under ``path``; one row per shard, in key order.

    The result has ``shard``, ``path``, the shard's number of ``documents`` and
    ``tokens`` and the tokens ``before`` it. Keys are integers; documents without one come
    first and can be read in order only. Repeated keys keep all their documents.
    NULL texts count as empty. A task that is run again writes new files, and only those of the
    finished attempt are listed.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, name = encoder(definition.value), f"{path}/{uuid.uuid4().hex}"
        files, at = fs.FileSystem.from_uri(name)
        files.create_dir(os.path.dirname(at), recursive=True)
        keys, named, lengths, shard = [], [], [], None
        id_bytes = 2 if max(encode.size, end_id + 1) <= 1 << 16 else 4
        with files.open_output_stream(at + ".ids") as out:
            for batch in batches:
                shard = int(batch.shard.iloc[0]) if len(batch) else shard
                keys.append(batch.key.to_numpy(np.int64))
                named.append(batch.named.to_numpy(bool))
                for t in batch.text:
                    ids = encode(t) + end
                    lengths.append(len(ids) // 4)
                    out.write(np.frombuffer(ids, "<u4").astype(f"<u{id_bytes}"))
        if lengths:
            with files.open_output_stream(at + ".npz") as out:
                out.write(index_file(np.concatenate(keys), np.concatenate(named), np.array(lengths, np.int64), id_bytes))
            yield pd.DataFrame({"shard": [shard], "path": [name], "documents": [len(lengths)], "tokens": [sum(lengths)]})

    order = ["named", "key", "tie", "place"]
    rows = docs.select(F.col(key).isNotNull().alias("named"), F.coalesce(F.col(key), F.lit(0)).cast("long").alias("key"),
                       F.col(text).alias("text"), F.xxhash64(text).alias("tie"), F.monotonically_increasing_id().alias("place"))
    written = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                     .select("named", "key", "text", F.spark_partition_id().alias("shard"))
                     .mapInPandas(write, "shard int, path string, documents long, tokens long"), "shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_digests(shards: DataFrame, key: str = "doc_id") -> DataFrame:
    """Look up every document of the shards; its place among all ids, length and checksum."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, before in zip(batch.path, batch.before):
                shard = Shard(path)
                rows = np.arange(len(shard.keys))
                # A key's first document is found by its slot, its repetitions follow.
                again = np.r_[False, (shard.keys[1:] == shard.keys[:-1]) & shard.named[1:] & shard.named[:-1]]
                found = np.where(shard.named & ~again, shard.rows(shard.keys), rows)
                starts = np.r_[0, shard.ends[:-1]][found]
                yield pd.DataFrame({
                    "key": pd.array(np.where(shard.named, shard.keys, 0), "Int64").copy() if shard.named.all()
                    else pd.array([k if n else None for k, n in zip(shard.keys.tolist(), shard.named)], "Int64"),
                    "start": before + starts, "n_tokens": shard.ends[found] - starts,
                    "ids_crc32": [zlib.crc32(shard.row(r)) for r in found.tolist()]})

    spread = shards.select("path", "before").repartition(max(1, shards.count()))
    return spread.mapInPandas(read, "key long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("key", key)


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files and return what the files hold of each."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_digests(write_token_files(documents(spark, source_dir), tokenizer_file, work_path(spark, "tokens")))
