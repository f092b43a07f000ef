"""Write flat, unindexed token files and count the tokens in each of their documents.

A token file contains only fixed-width ids, with a separator id after each document. Tasks scan blocks of a file for
separators independently. A prefix scan over one summary row per block then gives each block the number of preceding
documents and the start offset of its first document, even if that document spans many blocks.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from watchfloor.llm.batches import broadcast, iter_chunks, shuffle_partitions
from watchfloor.llm.bpe import BytePairCodec
from watchfloor.operators.joins import lookup_join
from watchfloor.operators.ordered import running
from watchfloor.session import stage
from watchfloor.sources.versions import StoragePath


def write_token_files(
    docs: DataFrame,
    codec: BytePairCodec,
    output_dir: str,
    separator: int,
    dtype: str = "<u2",
) -> DataFrame:
    """Encode ``docs (doc_id, text)`` into one flat file per task in ``output_dir``, which PyArrow must be able to open.

    Returns a manifest with one row per input row: the ``doc_id``, the file ``path``, the document's ``position`` in the
    file and the file's ``length`` so far. A null or empty text is written as a single separator. Duplicate rows are
    preserved, other columns are ignored, and empty input returns no rows. Each task attempt writes its own file and
    only successful attempts appear in the manifest, so use the manifest rather than a directory listing.
    """
    output_uri = StoragePath(docs.sparkSession, output_dir).absolute()
    broadcast_codec = broadcast(docs.sparkSession, codec)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(output_uri)
        filesystem.create_dir(root)
        filename, n_written = f"{uuid.uuid4().hex}.bin", 0
        with filesystem.open_output_stream(f"{root}/{filename}") as file:
            for chunk in iter_chunks(batches):
                ids = broadcast_codec.value.encode(chunk["text"])
                if (ids.values == separator).any() or ids.values.max(
                    initial=separator
                ) > np.iinfo(dtype).max:
                    raise ValueError(
                        f"all ids must fit into {dtype} and differ from the separator {separator}"
                    )
                file.write(
                    np.insert(ids.values, ids.offsets[1:], separator)
                    .astype(dtype)
                    .tobytes()
                )
                repeat_per_row = partial(pa.repeat, size=len(chunk))
                positions = n_written + np.arange(len(chunk))
                n_written += len(chunk)
                yield pa.record_batch(
                    [
                        chunk["doc_id"],
                        repeat_per_row(f"{output_uri}/{filename}"),
                        positions,
                        repeat_per_row(file.tell()),
                    ],
                    names=["doc_id", "path", "position", "length"],
                )

    schema = "doc_id bigint, path string, position bigint, length bigint"
    return stage(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
            write_partition, schema
        )
    )


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List the files under a directory or glob as ``(path, length)``, without reading their contents."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "length")
    )


def count_tokens(
    files: DataFrame, separator: int, dtype: str = "<u2", block_ids: int = 2**22
) -> DataFrame:
    """Return ``(path, position, start, n_tokens, terminated)`` for each document in ``files (path, length)``.

    ``position`` is the document's index in its file and ``start`` is its offset in ids, both zero-based. ``n_tokens``
    excludes the separator, so consecutive separators delimit an empty document. Ids after the last separator form a
    document with ``terminated`` false, and trailing bytes of an incomplete id are ignored. Files are deduplicated by
    path; those with a null path or length, or no ids, produce no rows. PyArrow must be able to open the paths on the
    executors.
    """
    n_ids = expr(f"max(length) DIV {np.dtype(dtype).itemsize} AS n")
    file_sizes = files.where("path IS NOT NULL").groupBy("path").agg(n_ids)
    blocks = file_sizes.where("n > 0").selectExpr(
        "path", "n", f"explode(sequence(0L, n - 1, {block_ids}L)) AS first_id"
    )
    scanned_blocks = stage(
        blocks.repartition(shuffle_partitions(files), "path", "first_id").mapInArrow(
            partial(_scan_blocks, separator, np.dtype(dtype), block_ids),
            "path string, n bigint, first_id bigint, ends array<int>",
        )
    )

    # Key each summary by the next block's offset, so that a block joins to the aggregates of the blocks before it.
    block_summaries = scanned_blocks.selectExpr(
        "path",
        f"first_id + {block_ids} AS first_id",
        "bigint(cardinality(ends)) AS earlier_documents",
        "first_id + try_element_at(ends, -1) + 1 AS open_start",
    )
    prefix_aggregates = running(
        block_summaries,
        ["path"],
        ["first_id"],
        {"earlier_documents": "sum", "open_start": "max"},
    )
    start_expr = (
        "if(place = 0, coalesce(open_start, 0), first_id + get(ends, place - 1) + 1)"
    )
    spans_expr = f"transform(ends, (end, place) -> struct({start_expr} AS start, first_id + end AS stop))"
    return (
        lookup_join(scanned_blocks, prefix_aggregates, ["path", "first_id"])
        .selectExpr("*", f"posexplode({spans_expr})")
        .selectExpr(
            "path",
            "coalesce(earlier_documents, 0) + pos AS position",
            "col.start",
            "col.stop - col.start AS n_tokens",
            "col.stop < n AS terminated",
        )
    )


def count_written_tokens(
    manifest: DataFrame, separator: int, dtype: str = "<u2"
) -> DataFrame:
    """Run :func:`count_tokens` on a :func:`write_token_files` manifest, returning ``(doc_id, n_tokens, terminated)``."""
    token_counts = count_tokens(manifest.select("path", "length"), separator, dtype)
    return token_counts.join(manifest.drop("length"), ["path", "position"]).select(
        "doc_id", "n_tokens", "terminated"
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _scan_blocks(
    separator: int, dtype: np.dtype, block_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append an ``ends`` column with the offsets within each block at which documents end."""
    for batch in batches:
        for row_index, block in enumerate(batch.to_pylist()):
            n_ids = min(block_ids, block["n"] - block["first_id"])
            filesystem, path = _resolve_filesystem(block["path"])
            with filesystem.open_input_file(path) as file:
                content = file.read_at(
                    n_ids * dtype.itemsize, block["first_id"] * dtype.itemsize
                )
            ids = np.frombuffer(content, dtype, n_ids)
            is_unterminated = (
                block["first_id"] + n_ids == block["n"] and ids[-1] != separator
            )
            ends = np.flatnonzero(np.append(ids == separator, is_unterminated)).astype(
                np.int32
            )
            yield batch.slice(row_index, 1).append_column(
                "ends", pa.ListArray.from_arrays([0, len(ends)], ends)
            )
