"""Write and read token ids as flat binary files that a trainer can memory-map.

Documents are range-partitioned by id, and each partition streams into one shard of three files::

    shard-000007.tokens    concatenated token ids, as little-endian unsigned 16- or 32-bit integers
    shard-000007.offsets   document start offsets plus the final end offset; unsigned 64-bit
    shard-000007.ids       document ids, as an Arrow file

The Parquet table ``manifest`` lists the shards. Its ``base`` is the prefix sum of their sizes, so a
document's global offset is its shard's base plus its local offset, and tasks can write
independently. Files are moved into place when complete and the manifest is written last, so task
retries are idempotent and a folder without a manifest is an incomplete write.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.cluster import (
    folder_name,
    estimate_num_partitions,
    estimate_scan_bytes,
    temporary_stages,
)
from tallyhouse.errors import TallyhouseError
from tallyhouse.llm.batches import (
    Batches,
    split_ranges_by_size,
    split_batches,
    split_words,
)
from tallyhouse.llm.documents import select_texts
from tallyhouse.operators.ordering import with_running_sums
from tallyhouse.sinks.files import SharedFolder
from tallyhouse.sinks.storage import Storage

# Maps a batch of texts to their concatenated token ids and the end offset of each text.
_Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_SHARD_SCHEMA = "shard bigint, dtype string, n_documents bigint, n_tokens bigint"
_OFFSET_TYPE = np.dtype("<u8")
_DOC_ID_ARROW_SCHEMA = pa.schema({"doc_id": pa.int64()})

_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_LENGTH = 64
_WORDS_PER_CALL = 2048
_TOKENS_PER_READ = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A JSON-serialized ``tokenizers`` tokenizer and its end-of-document token id.

    Set ``ignores_spacing`` if the tokenizer splits on whitespace and discards it. Encodings are
    then cached per word, which produces the same ids several times faster.
    """

    tokenizer_json: str
    end_id: int
    ignores_spacing: bool = False

    @classmethod
    def load(
        cls,
        name: str,
        end_id: int,
        ignores_spacing: bool = False,
        folder: str | None = None,
    ) -> Self:
        """Read a tokenizer from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"]) / name
        return cls(path.read_text(encoding="utf-8"), end_id, ignores_spacing)

    def tokenizer(self) -> Tokenizer:
        """Build the tokenizer with padding and truncation disabled."""
        tokenizer = Tokenizer.from_str(self.tokenizer_json)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        if self.ignores_spacing:
            sample_text = "Two  words,\nand 42 more."
            per_word_ids = chain.from_iterable(
                _encode_texts(tokenizer, sample_text.split())
            )
            if list(per_word_ids) != _encode_texts(tokenizer, [sample_text])[0]:
                raise ValueError(
                    "this tokenizer does not ignore the spacing between words"
                )
        return tokenizer

    def dtype(self) -> str:
        """Return the narrowest supported dtype that fits every token id."""
        max_id = max(self.end_id, *self.tokenizer().get_vocab().values())
        return "<u2" if max_id < 1 << 16 else "<u4"


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    input_bytes_per_shard: int = 128 << 20,
) -> DataFrame:
    """Tokenize all rows into ``folder`` in ascending ``doc_id`` order and return the manifest.

    A null or empty text is encoded as just the end id. Null ids sort last, ties on id are broken by
    a hash of the text, and duplicate rows are preserved. Empty input produces an empty manifest.
    Raises ``TallyhouseError`` if the folder already has a manifest.
    """
    spark = docs.sparkSession
    folder = folder_name(folder)
    if Storage(spark, folder).exists("manifest"):
        raise TallyhouseError(f"{folder} already holds token files")
    n_shards = estimate_num_partitions(
        spark, estimate_scan_bytes(docs), input_bytes_per_shard
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    write_shard = partial(
        _write_shard, SharedFolder(spark, folder), vocabulary, vocabulary.dtype()
    )
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with temporary_stages(spark) as materialize:
        shards = materialize(sorted_docs.mapInArrow(write_shard, _SHARD_SCHEMA))
        shard_offsets = with_running_sums(
            shards, [], ["shard"], {"end": F.col("n_tokens")}
        )
        manifest = shard_offsets.selectExpr(*shards.columns, "end - n_tokens AS base")
        manifest.write.parquet(f"{folder}/manifest")
    return _read_manifest(spark, folder)


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and token ``ids``.

    The ids are an array or, if ``packed``, the bytes of little-endian unsigned 32-bit integers.
    """
    folder = folder_name(folder)
    manifest = _read_manifest(spark, folder)
    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "shard"
    )
    return partitioned_manifest.mapInArrow(
        partial(_read_shards, SharedFolder(spark, folder), packed),
        f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<long>'}",
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, base bigint").parquet(
        f"{folder}/manifest"
    )


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def _make_text_encoder(tokenizer: Tokenizer, dtype: str) -> _Encoder:
    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = _encode_texts(tokenizer, texts.to_pylist())
        return np.fromiter(chain.from_iterable(ids), dtype), np.cumsum(
            list(map(len, ids))
        )

    return encode


def _word_encoder(tokenizer: Tokenizer, dtype: str) -> _Encoder:
    cache: dict[str, bytes] = {}
    bytes_per_id = np.dtype(dtype).itemsize
    # The model's internal word cache outlives the model, so a reused worker would leak one per task.
    if hasattr(tokenizer.model, "_resize_cache"):
        tokenizer.model._resize_cache(0)

    def cache_words(words: list[str]) -> None:
        encoded = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoded.ids, dtype).tobytes()
        offsets = (
            bytes_per_id * np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
        ).tolist()
        cache.update(
            (word, ids[offsets[i] : offsets[i + 1]]) for i, word in enumerate(words)
        )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Evict the newest entries first (LIFO), since frequent words tend to be cached early.
        while len(cache) > _WORD_CACHE_SIZE:
            cache.popitem()
        words = split_words(texts)
        unique_words = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        cache_misses = [word for word in unique_words if word not in cache]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            cache_words(cache_misses[start : start + _WORDS_PER_CALL])
        encoded_words = pa.array(
            [cache[word] for word in unique_words], pa.large_binary()
        ).take(words.codes)
        for word in cache_misses:
            if len(word) > _MAX_CACHED_WORD_LENGTH:
                del cache[word]
        offsets = np.cumulative_sum(
            pc.binary_length(encoded_words).to_numpy(), include_initial=True
        )
        ids = np.frombuffer(
            encoded_words.buffers()[2], dtype, offsets[-1] // bytes_per_id
        )
        return ids, offsets[words.bounds[1:]] // bytes_per_id

    return encode


def _write_shard(
    folder: SharedFolder, vocabulary: Vocabulary, dtype: str, batches: Batches
) -> Batches:
    batches = split_batches(batches)
    first_batch = next(batches, None)
    if first_batch is None:
        return
    make_encoder = _word_encoder if vocabulary.ignores_spacing else _make_text_encoder
    encode = make_encoder(vocabulary.tokenizer(), dtype)
    shard = TaskContext.get().partitionId()
    n_documents = 0
    n_tokens = 0
    with (
        folder.create(_shard_file_name(shard, "tokens")) as token_file,
        folder.create(_shard_file_name(shard, "offsets")) as offset_file,
        folder.create(_shard_file_name(shard, "ids")) as id_file,
        pa.ipc.new_file(id_file, _DOC_ID_ARROW_SCHEMA) as id_writer,
    ):
        offset_file.write(np.zeros(1, _OFFSET_TYPE))
        for batch in chain([first_batch], batches):
            ids, ends = encode(batch["text"])
            token_file.write(np.insert(ids, ends, vocabulary.end_id))
            offset_file.write(
                (n_tokens + ends + np.arange(1, len(ends) + 1)).astype(_OFFSET_TYPE)
            )
            id_writer.write(
                pa.record_batch([batch["doc_id"]], schema=_DOC_ID_ARROW_SCHEMA)
            )
            n_documents += len(batch)
            n_tokens += len(ids) + len(batch)
    yield pa.RecordBatch.from_pylist(
        [
            {
                "shard": shard,
                "dtype": dtype,
                "n_documents": n_documents,
                "n_tokens": n_tokens,
            }
        ]
    )


def _read_shards(folder: SharedFolder, packed: bool, batches: Batches) -> Batches:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with (
            folder.open(_shard_file_name(shard["shard"], "tokens")) as token_file,
            folder.open(_shard_file_name(shard["shard"], "offsets")) as offset_file,
            folder.open(_shard_file_name(shard["shard"], "ids")) as id_file,
        ):
            doc_ids = pa.ipc.open_file(id_file).read_all()["doc_id"]
            offsets = _read_array_slice(
                offset_file, _OFFSET_TYPE, 0, len(doc_ids) + 1
            ).view("<i8")
            for start, stop in split_ranges_by_size(np.diff(offsets), _TOKENS_PER_READ):
                bounds = offsets[start : stop + 1]
                ids = _read_array_slice(
                    token_file, np.dtype(shard["dtype"]), bounds[0], bounds[-1]
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:stop].combine_chunks(),
                        "start": shard["base"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": _split_by_document(ids, bounds - bounds[0], packed),
                    }
                )


def _shard_file_name(shard: int, extension: str) -> str:
    return f"shard-{shard:06d}.{extension}"


def _read_array_slice(
    file: pa.NativeFile, dtype: np.dtype, start: int, stop: int
) -> np.ndarray:
    """Read elements ``[start, stop)`` from a binary file; zero-copy if it is memory-mapped."""
    file.seek(start * dtype.itemsize)
    return np.frombuffer(
        file.read_buffer((stop - start) * dtype.itemsize), dtype, stop - start
    )


def _split_by_document(ids: np.ndarray, bounds: np.ndarray, packed: bool) -> pa.Array:
    if not packed:
        return pa.ListArray.from_arrays(bounds, ids.astype(np.int64))
    buffers = [
        None,
        pa.py_buffer((4 * bounds).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
