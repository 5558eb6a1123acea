"""Store token ids as length-delimited record files, with a separate offset index for shuffled reads.

A dataset directory contains ``records/`` (see ``record_format``) and the Parquet table ``index/``. Tasks
write record files directly to the shared file system, using unique file names for each attempt. The index
is written last and references only files from successful attempts, so a lost executor leaves at most
orphaned files.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.frames import project
from tillstream.llm.arrays import (
    BATCH_BYTES,
    split_batch_by_bytes,
    slice_by_size,
    release_memory,
)
from tillstream.llm.documents import TEXT_EXPR, get_doc_id_type
from tillstream.llm.record_format import encode_record, decode_record
from tillstream.llm.tokenizing import Encoder
from tillstream.operators.prefix_sums import with_prefix_sums
from tillstream.session import defaults
from tillstream.storage import (
    ScratchScope,
    glob_paths,
    full_uri,
    make_folder,
    materialize,
)

FILE_BYTES = 256 << 20
ENCODE_BATCH_BYTES = 8 << 20
READ_TASK_BYTES = 64 << 20


@dataclass(frozen=True)
class TokenRecords:
    """Reader for a dataset written by ``write_token_records``."""

    spark: SparkSession
    path: str

    def index(self) -> DataFrame:
        """Read the index: ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``file``, ``offset``, ``length``."""
        return self.spark.read.parquet(f"{self.path}/index")

    def read(self, shuffle_seed: int | None = None) -> DataFrame:
        """Read ``doc_id``, ``start`` and ``ids`` for every record, in write order or shuffled by ``shuffle_seed``.

        Only the index is sorted; each record is then read at its offset. A corrupt record fails the read.
        """
        return self.map(lambda ids: (ids,), "ids array<int>", shuffle_seed)

    def map(
        self,
        describe: Callable[[np.ndarray], tuple],
        columns_ddl: str,
        shuffle_seed: int | None = None,
    ) -> DataFrame:
        """Like ``read``, but replace ``ids`` with the result of ``describe(ids)``, whose schema is ``columns_ddl``."""
        index = self.index()
        total_bytes = index.selectExpr("nvl(sum(length), 0)").first()[0]
        num_partitions = max(
            total_bytes // READ_TASK_BYTES + 1,
            min(total_bytes // BATCH_BYTES, self.spark.sparkContext.defaultParallelism),
        )
        sort_key = (
            F.col("start")
            if shuffle_seed is None
            else F.xxhash64(F.lit(shuffle_seed), "start")
        )
        sorted_index = index.repartitionByRange(
            num_partitions, sort_key
        ).sortWithinPartitions(sort_key)
        schema = StructType.fromDDL(
            f"doc_id {get_doc_id_type(index)}, start bigint, {columns_ddl}"
        )
        read_partition = partial(
            _read_records,
            _records_uri(self.spark, self.path),
            describe,
            to_arrow_schema(schema),
        )
        return sorted_index.mapInArrow(read_partition, schema)


def write_token_records(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    file_bytes: int = FILE_BYTES,
) -> TokenRecords:
    """Tokenize each text without truncation and write one record per row, in ascending ``doc_id`` order.

    ``tokenizer_path`` is read only on the driver; see ``Encoder`` for ``by_word``. Output rolls over to a new
    file after about ``file_bytes``. Raises FileExistsError if ``path`` already contains an index.

    Null or empty text produces a record containing only ``end_id``. Rows that share an id are ordered
    deterministically by text hash, and null ids sort last. Empty input produces an empty index, and other
    columns are ignored.
    """
    spark = docs.sparkSession
    if glob_paths(spark, f"{path}/index"):
        raise FileExistsError(f"{path} already holds token records")
    get_encoder = _broadcast_encoder(
        spark, Path(tokenizer_path).read_text(encoding="utf-8"), end_id, by_word
    )
    make_folder(spark, f"{path}/records")
    write_partition = partial(
        _write_records, _records_uri(spark, path), get_encoder, file_bytes
    )
    sorted_docs = project(docs, "doc_id", text=TEXT_EXPR).orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64("text")
    )
    schema = f"doc_id {get_doc_id_type(docs)}, n_tokens bigint, file string, offset bigint, length bigint"
    with ScratchScope(), defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(ENCODE_BATCH_BYTES)}
    ):
        entries = with_prefix_sums(
            materialize(sorted_docs.mapInArrow(write_partition, schema)),
            ["file", "offset"],
            start="n_tokens",
        )
        entries.select(
            "doc_id", "start", "n_tokens", "file", "offset", "length"
        ).write.parquet(f"{path}/index")
    return TokenRecords(spark, path)


def _records_uri(spark: SparkSession, path: str) -> str:
    """Return the records directory URI, mapping Hadoop's ``s3a`` and ``s3n`` schemes to Arrow's ``s3``."""
    return re.sub(r"^s3[an]:", "s3:", full_uri(spark, f"{path}/records"))


def _broadcast_encoder(
    spark: SparkSession, definition: str, end_id: int, by_word: bool
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer definition and return a getter that lazily initializes the encoder.

    Worker processes retain broadcast values across tasks, so the encoder and its word cache are reused.
    """
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"], end_id, by_word
            )
        return broadcast_state.value["encoder"]

    return get_encoder


def _write_records(
    folder_uri: str,
    encoder: Callable[[], Encoder],
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition to record files and yield its index entries. File names sort in write order."""
    file_system, records_dir = FileSystem.from_uri(folder_uri)
    chunks = (
        chunk
        for batch in batches
        for chunk in split_batch_by_bytes(batch, min(ENCODE_BATCH_BYTES, file_bytes))
    )
    for file_idx, first_chunk in enumerate(chunks):
        file_name = f"{TaskContext.get().partitionId():08d}-{file_idx:06d}-{uuid4().hex}.records"
        with file_system.open_output_stream(
            f"{records_dir}/{file_name}", buffer_size=BATCH_BYTES
        ) as file:
            for chunk in chain([first_chunk], chunks):
                entries = []
                for token_ids in encoder().encode(chunk["text"]):
                    record = encode_record(token_ids)
                    entries.append(
                        {
                            "n_tokens": len(token_ids),
                            "file": file_name,
                            "offset": file.tell(),
                            "length": len(record),
                        }
                    )
                    file.write(record)
                yield pa.RecordBatch.from_pylist(entries).add_column(
                    0, "doc_id", chunk["doc_id"]
                )
                if file.tell() >= file_bytes:
                    break
    release_memory()


def _read_records(
    folder_uri: str,
    describe: Callable[[np.ndarray], tuple],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, records_dir = FileSystem.from_uri(folder_uri)
    for batch in batches:
        for chunk in slice_by_size(batch["length"].to_numpy(), 2 * BATCH_BYTES):
            entries = batch[chunk]
            mapped_rows = map(
                describe, _fetch_token_ids(file_system, records_dir, entries)
            )
            yield pa.record_batch(
                [entries["doc_id"], entries["start"], *zip(*mapped_rows)], schema=schema
            )
    release_memory()


def _fetch_token_ids(
    file_system: FileSystem, records_dir: str, entries: pa.RecordBatch
) -> list[np.ndarray]:
    """Read the token ids for the given index entries, opening each file only once."""
    file_names = entries["file"].to_numpy(zero_copy_only=False)
    offsets = entries["offset"].to_pylist()
    lengths = entries["length"].to_pylist()
    token_ids_by_row = {}
    for file_name in set(file_names):
        with file_system.open_input_file(f"{records_dir}/{file_name}") as file:
            for row_idx in np.flatnonzero(file_names == file_name).tolist():
                try:
                    token_ids_by_row[row_idx] = decode_record(
                        file.read_at(lengths[row_idx], offsets[row_idx])
                    )
                except ValueError as exc:
                    raise ValueError(
                        f"{file_name} at offset {offsets[row_idx]}: {exc}"
                    ) from exc
    return [token_ids_by_row[row_idx] for row_idx in range(len(file_names))]
