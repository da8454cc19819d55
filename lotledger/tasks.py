"""Executor-side Python functions that process Arrow batches inside Spark tasks.

This module is pickled by value with each job, so executors need NumPy and PyArrow but not this
package. It must therefore not import anything from the package.
"""

from __future__ import annotations

import posixpath
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]
FileChunks = Iterator[tuple[str, str, bytes]]

_BATCHES_PER_COMPACTION = 100


def resolve_filesystem(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to a PyArrow file system and path."""
    scheme, _, path = qualified_path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    scheme = {"s3a": "s3"}.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"{scheme}:{quote(path, safe='/:@')}")


def _iter_file_chunks(batches: Batches) -> FileChunks:
    """Concatenate each batch's rows into one (path, member, bytes) chunk per file and member."""
    for batch in batches:
        grouped = (
            pa.table(batch)
            .group_by(["path", "member"], use_threads=False)
            .aggregate([("content", "list")])
            .sort_by([("path", "ascending"), ("member", "ascending")])
        )
        content = pc.binary_join(
            grouped["content_list"], pa.scalar(b"", batch["content"].type)
        )
        columns = (grouped["path"], grouped["member"], content)
        yield from zip(*(column.to_pylist() for column in columns))


def fill_plain_file(stream: pa.NativeFile, pieces: FileChunks) -> None:
    """Write the chunks to the output stream sequentially."""
    for _, _, content in pieces:
        stream.write(content)


def fill_zip_file(stream: pa.NativeFile, pieces: FileChunks) -> None:
    """Write the chunks as the members of a ZIP archive."""
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, member_chunks in groupby(pieces, itemgetter(1)):
            with archive.open(name, "w") as member:
                fill_plain_file(member, member_chunks)


def _aggregate_by_path(table: pa.Table, summary: Mapping[str, str]) -> pa.Table:
    aggregated = table.group_by("path", use_threads=False).aggregate(
        list(summary.items())
    )
    return aggregated.rename_columns(["path", *summary])


def write_files(
    folder: str, fill: Callable[..., None], summary: Mapping[str, str], batches: Batches
) -> Batches:
    """Stream sorted (path, member, content) rows into files and yield a manifest with their sizes.

    The manifest also has the per-file 'sum' or 'max' of each column in `summary`. Files are staged
    in `_drafts` and moved only once complete, so killed or retried tasks leave no partial output.
    """
    filesystem, root = resolve_filesystem(folder)
    sizes, summaries = {}, []

    def record_summary(batch: pa.RecordBatch) -> pa.RecordBatch:
        summaries.append(_aggregate_by_path(pa.table(batch), summary))
        return batch

    for path, chunks in groupby(
        _iter_file_chunks(map(record_summary, batches)), itemgetter(0)
    ):
        if ".." in path.split("/"):
            raise ValueError(f"{path!r} leads out of the output folder")
        temp_path = f"{root}/_drafts/{uuid.uuid4().hex}"
        final_path = f"{root}/{path}"
        for file_path in (temp_path, final_path):
            filesystem.create_dir(posixpath.dirname(file_path))
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            fill(stream, chunks)
            sizes[path] = stream.tell()
        filesystem.move(temp_path, final_path)
    if sizes:
        manifest = _aggregate_by_path(pa.concat_tables(summaries), summary)
        ordered_sizes = [sizes[path] for path in manifest["path"].to_pylist()]
        yield from manifest.append_column(
            "size_bytes", pa.array(ordered_sizes)
        ).to_batches()


def probe_folder(folder: str, _: Batches) -> Batches:
    """Yield one row with the error in `fault` if this task cannot access the folder, else none."""
    try:
        filesystem, root = resolve_filesystem(folder)
        if filesystem.get_file_info(root).type != fs.FileType.Directory:
            raise FileNotFoundError("no such folder")
    except (OSError, pa.ArrowException) as error:
        yield pa.record_batch({"fault": [str(error)]})


def _get_mtime_micros(file: fs.FileInfo) -> int | None:
    """Return a file's mtime in microseconds (Spark's precision), or None if there is no file."""
    return file.mtime_ns // 1000 if file.is_file else None


def list_files(folder: str, _: Batches) -> Batches:
    """Yield the name (`file_name`) and modification time (`micros`) of each file in a folder."""
    filesystem, root = resolve_filesystem(folder)
    if files := [
        file for file in filesystem.get_file_info(fs.FileSelector(root)) if file.is_file
    ]:
        names = [file.base_name for file in files]
        yield pa.record_batch(
            {"file_name": names, "micros": list(map(_get_mtime_micros, files))}
        )


def read_files(folder: str, listings: Iterator[pa.StructArray]) -> Iterator[pa.Array]:
    """Yield each listed file's bytes, one file at a time, or null if it was removed or replaced."""
    filesystem, root = resolve_filesystem(folder)
    for file in chain.from_iterable(listing.to_pylist() for listing in listings):
        path = f"{root}/{file['file_name']}"
        content = None
        if _get_mtime_micros(filesystem.get_file_info(path)) == file["micros"]:
            with filesystem.open_input_stream(path, compression=None) as stream:
                content = stream.read()
        yield pa.array([content], pa.binary())


def move_files(source: str, target: str, batches: Batches) -> Batches:
    """Move the listed files from `source` to `target` and yield the collision count as `clashes`.

    On a name collision, the file goes to a subfolder named after its mtime to avoid overwriting.
    Removed or replaced files are skipped, so task retries are idempotent.
    """
    filesystem, source_root = resolve_filesystem(source)
    _, target_root = resolve_filesystem(target)
    collisions = 0
    for file in chain.from_iterable(batch.to_pylist() for batch in batches):
        name, folder = file["file_name"], target_root
        file_info = filesystem.get_file_info(f"{source_root}/{name}")
        if _get_mtime_micros(file_info) != file["micros"]:
            continue
        if filesystem.get_file_info(f"{folder}/{name}").type != fs.FileType.NotFound:
            folder = f"{folder}/{file_info.mtime:%Y%m%dT%H%M%S.%fZ}"
            collisions = collisions + 1
            filesystem.create_dir(folder)
        filesystem.move(file_info.path, f"{folder}/{name}")
    yield pa.record_batch({"clashes": [collisions]})


def contract_edges(batches: Batches) -> Batches:
    """Replace (a, b) edges with one edge from each node to its connected component's minimum node.

    Like a combiner, this processes a bounded slice of one partition and preserves connectivity.
    """
    while batch_group := list(islice(batches, _BATCHES_PER_COMPACTION)):
        edges = pa.Table.from_batches(batch_group)
        nodes = pa.chunked_array(edges["a"].chunks + edges["b"].chunks).unique().sort()
        a, b = (
            pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in ("a", "b")
        )
        parent = np.arange(len(nodes))
        while (parent[a] != parent[b]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[a], parent[b]),
                np.minimum(parent[a], parent[b]),
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        yield pa.record_batch({"a": nodes, "b": nodes.take(parent)})
