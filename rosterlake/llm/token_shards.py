"""Write token ids in training order to binary shards that a trainer reads sequentially.

Documents are tokenized, concatenated and split into fixed-length sequences. A seeded permutation
assigns each sequence a slot, and each range of slots is written to one headerless file. Every
training step therefore maps to a known byte offset, and a trainer can resume from a slot number.

Tokens are shuffled only once: they stay in spool files while only document lengths are sorted.
"""

import json
import math
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.llm.offsets import with_offsets
from rosterlake.llm.permutation import permute
from rosterlake.llm.spans import lengths_to_bounds, list_array, concat_ranges
from rosterlake.llm.vocabulary import Vocabulary
from rosterlake.llm.workers import (
    Batches,
    locate,
    map_batches,
    map_groups,
    split_batches,
    writing,
)
from rosterlake.sources.files import FileStore
from rosterlake.sources.scratch import materialize, create_scratch_folder, short_lived

INDEX_SCHEMA = (
    "slot bigint, shard int, byte_offset bigint, n_tokens int, doc_ids array<bigint>, "
    "doc_starts array<int>, crc32 bigint"
)

_IPC_WRITE_OPTIONS = pa.ipc.IpcWriteOptions(
    compression=pa.Codec("zstd", 5), use_threads=False
)


@dataclass(frozen=True)
class Manifest:
    """Metadata required to read a folder of shards."""

    sequences: int
    sequence_length: int
    sequences_per_shard: int
    id_type: str
    end_of_text: int
    vocabulary: str
    seed: int
    index: str

    @classmethod
    def of(cls, folder: str) -> "Manifest":
        """Load the manifest from a completed shard folder."""
        fs, path = locate(f"{folder}/manifest.json")
        with fs.open_input_stream(path) as file:
            return cls(**json.loads(file.read()))

    @property
    def shards(self) -> int:
        """The number of shard files."""
        return math.ceil(self.sequences / self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.id_type).itemsize


def shard_path(folder: str, shard: int) -> str:
    """Return the file path of a shard."""
    return f"{folder}/shard-{shard:07d}.bin"


def write_token_shards(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Tokenize the `text` column, write the shards to a folder and return the sequence index.

    Every document ends with the end-of-text token, so a null or empty one yields only that token.
    Long documents span multiple sequences, and the last sequence is padded with end-of-text.
    Duplicate rows are kept, and each copy is placed independently. Only `doc_id` (nullable) and
    `text` are read; the output does not depend on input order or partitioning.

    The index is stored next to the shards and lists each sequence's documents and start offsets.
    `manifest.json` is written last, even for empty input: a folder without it can be rewritten,
    and one with it raises `FileExistsError`. Each task holds one shard in memory.
    """
    spark = docs.sparkSession
    store = FileStore(spark, folder)
    folder = store.qualified(folder)
    if is_finished(spark, folder):
        raise FileExistsError(f"{folder} holds finished shards")
    store.make_folder(folder)
    with short_lived():
        spool = create_scratch_folder(spark, "spool")
        doc_offsets, total_tokens = _assign_token_offsets(
            _spool_tokens(docs, vocabulary, spool), seed
        )
        manifest = Manifest(
            sequences=-(-total_tokens // sequence_length),
            sequence_length=sequence_length,
            sequences_per_shard=sequences_per_shard,
            id_type=vocabulary.id_type.str,
            end_of_text=vocabulary.end_of_text,
            vocabulary=vocabulary.name,
            seed=seed,
            index=f"index-{uuid4().hex}",
        )
        split_frame = partial(_split_frame_by_shard, spool=spool, manifest=manifest)
        segments = map_groups(
            doc_offsets, "frame", split_frame, "shard int, pieces binary"
        )
        by_shard = segments.repartitionById(max(manifest.shards, 1), "shard")
        write = partial(_write_shard, folder=folder, manifest=manifest)
        map_batches(by_shard, write, INDEX_SCHEMA).write.parquet(
            f"{folder}/{manifest.index}"
        )
    store.publish_text(
        json.dumps(asdict(manifest), indent=2), f"{folder}/manifest.json"
    )
    return read_index(spark, folder)


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains a complete set of shards."""
    return FileStore(spark, folder).exists(f"{folder}/manifest.json")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of a completed shard folder, with one row per sequence."""
    manifest = Manifest.of(FileStore(spark, folder).qualified(folder))
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/{manifest.index}")


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at `first_slot`. Does not require Spark."""
    manifest = Manifest.of(folder)
    first_shard, first_row = divmod(
        min(first_slot, manifest.sequences), manifest.sequences_per_shard
    )
    for shard in range(first_shard, manifest.shards):
        fs, path = locate(shard_path(folder, shard))
        with fs.open_input_file(path) as file:
            file.seek(first_row * manifest.stride if shard == first_shard else 0)
            while block := file.read(256 * manifest.stride):
                ids = np.frombuffer(block, manifest.id_type)
                yield from ids.reshape(-1, manifest.sequence_length)


def _spool_tokens(docs: DataFrame, vocabulary: Vocabulary, spool: str) -> DataFrame:
    """Spool tokens to files in frames, and return each document's `frame` and `position`.

    Each task attempt writes its own file, so committed rows point to valid data despite retries.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenize(batches: Batches) -> Batches:
        name = uuid4().hex
        fs, path = locate(f"{spool}/{name}")
        with fs.open_output_stream(path) as file:
            for batch in split_batches(batches, 1 << 23):
                ids, bounds = broadcast_vocab.value.encode(batch["text"])
                frame = f"{name} {file.tell()} {file.write(_serialize_batch(pa.record_batch({'ids': ids})))}"
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "content": batch["content"],
                        "frame": pa.repeat(frame, batch.num_rows),
                        "position": bounds[:-1],
                        "n_tokens": np.diff(bounds),
                    }
                )

    text = docs["text"].cast("string")
    texts = docs.select(
        docs["doc_id"].cast("bigint"), F.xxhash64(text).alias("content"), text
    )
    schema = (
        "doc_id bigint, content bigint, frame string, position bigint, n_tokens bigint"
    )
    return materialize(map_batches(texts, tokenize, schema))


def _assign_token_offsets(spooled: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Add each document's `start` offset in the token stream, and return the total token count too.

    Rows are ordered by a hash of their rank rather than their id, to spread duplicates apart.
    """
    ranked, _ = with_offsets(
        spooled, "rank", F.lit(1), ["doc_id", "content", "frame", "position"]
    )
    sort_keys = [F.xxhash64(F.lit(seed), "rank"), "rank"]
    return with_offsets(ranked.drop("content"), "start", F.col("n_tokens"), sort_keys)


def _split_frame_by_shard(
    docs: pa.RecordBatch, spool: str, manifest: Manifest
) -> pa.RecordBatch:
    """Split one frame's documents at sequence boundaries, and serialize the segments by shard."""
    name, offset, size = docs["frame"][0].as_py().split()
    fs, path = locate(f"{spool}/{name}")
    with fs.open_input_file(path) as file:
        ids = _deserialize_batch(file.read_at(int(size), int(offset)))["ids"]
    docs = docs.sort_by("position")
    seq_len = manifest.sequence_length
    starts = docs["start"].to_numpy()
    ends = starts + docs["n_tokens"].to_numpy()
    counts = (ends - 1) // seq_len - starts // seq_len + 1
    doc_idx = np.repeat(np.arange(len(docs)), counts)
    seq_idx = concat_ranges(starts // seq_len, counts)
    segment_starts = np.maximum(starts[doc_idx], seq_idx * seq_len)
    slots = permute(seq_idx, manifest.sequences, manifest.seed)
    segments = pa.record_batch(
        {
            "slot": slots,
            "start": (segment_starts % seq_len).astype(np.int32),
            "doc_id": docs["doc_id"].take(doc_idx),
            "ids": list_array(
                ids, np.minimum(ends[doc_idx], (seq_idx + 1) * seq_len) - segment_starts
            ),
        }
    )
    order = np.argsort(slots)
    shards, sizes = np.unique(slots // manifest.sequences_per_shard, return_counts=True)
    payloads = [
        _serialize_batch(segments.take(rows))
        for rows in np.split(order, lengths_to_bounds(sizes)[1:-1])
    ]
    return pa.record_batch({"shard": shards.astype(np.int32), "pieces": payloads})


def _write_shard(parcels: Batches, folder: str, manifest: Manifest) -> Batches:
    """Write a partition's segments as one shard, placing tokens by offset to avoid a sort."""
    if (first_batch := next(parcels, None)) is None:
        return
    shard = first_batch["shard"][0].as_py()
    first_slot = shard * manifest.sequences_per_shard
    count = min(manifest.sequences_per_shard, manifest.sequences - first_slot)
    sequences = np.full(
        (count, manifest.sequence_length), manifest.end_of_text, manifest.id_type
    )
    token_counts = np.zeros(count, np.int32)
    metadata = []
    for payload in chain.from_iterable(
        batch["pieces"] for batch in chain([first_batch], parcels)
    ):
        segments = _deserialize_batch(payload.as_py())
        ids = segments["ids"].values.to_numpy()
        offsets = segments["ids"].offsets.to_numpy()
        rows = segments["slot"].to_numpy() - first_slot
        starts = segments["start"].to_numpy()
        for row, start, low, high in zip(
            rows, starts, offsets[:-1], offsets[1:], strict=True
        ):
            sequences[row, start : start + high - low] = ids[low:high]
        np.add.at(token_counts, rows, np.diff(offsets))
        metadata.append(segments.drop_columns("ids"))
    with writing(shard_path(folder, shard)) as file:
        file.write(sequences.data)
    metadata = pa.concat_batches(metadata).sort_by(
        [("slot", "ascending"), ("start", "ascending")]
    )
    slots, docs_per_slot = np.unique(metadata["slot"].to_numpy(), return_counts=True)
    yield pa.record_batch(
        {
            "slot": slots,
            "shard": np.full(count, shard, np.int32),
            "byte_offset": np.arange(count) * manifest.stride,
            "n_tokens": token_counts,
            "doc_ids": list_array(metadata["doc_id"], docs_per_slot),
            "doc_starts": list_array(metadata["start"], docs_per_slot),
            "crc32": [zlib.crc32(sequence) for sequence in sequences],
        }
    )


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=_IPC_WRITE_OPTIONS) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(payload: bytes) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload, options=options).read_next_batch()
