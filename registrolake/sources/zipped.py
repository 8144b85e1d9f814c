"""Read named members of ZIP archives as lines, in parallel, with a Python data source.

Spark's file readers cannot open a ZIP, and a compressed member cannot be split, so
the unit of parallelism is one member: the reader plans one input partition per
requested (archive, member) and each executor streams its member, splitting lines at
0x0A and yielding Arrow batches. Nothing is unpacked to local disk and no archive is
held in memory whole. Archives may lie on any file system that Arrow can open by its
address: a shared folder, HDFS or object storage.

A requested member that an archive lacks fails the read while it is planned, with an
error naming the member, before any row is produced. Members that were not requested
are ignored.
"""

from __future__ import annotations

import json
import zipfile
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

LINES_SCHEMA = "arquivo string, num_linha bigint, conteudo binary"
FORMAT_NAME = "zip_member_lines"

CHUNK_BYTES = 1 << 20
BATCH_LINES = 8192
# Archives whose member lists are read at a time while the read is planned.
OPEN_ARCHIVES = 16


class MissingMember(FileNotFoundError):
    """A requested member is not in its archive."""


class MemberPartition(InputPartition):
    def __init__(self, archive: str, member: str):
        super().__init__((archive, member))
        self.archive = archive
        self.member = member


def open_archive(path: str) -> zipfile.ZipFile:
    """The ZIP archive at an absolute path or an address such as ``hdfs://...``."""
    files, inner = FileSystem.from_uri(path)
    return zipfile.ZipFile(files.open_input_file(inner))


def member_names(path: str) -> set[str]:
    """Names of the members of one archive."""
    with open_archive(path) as archive:
        return set(archive.namelist())


def iter_lines(stream, chunk_bytes: int = CHUNK_BYTES) -> Iterator[bytes]:
    """Lines of a byte stream split only at 0x0A; a final unterminated line counts."""
    pending = b""
    while True:
        chunk = stream.read(chunk_bytes)
        if not chunk:
            break
        pending += chunk
        *complete, pending = pending.split(b"\n")
        yield from complete
    if pending:
        yield pending


class ZipMemberLinesReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.requests = [tuple(r) for r in json.loads(options["requests"])]
        self.batch_lines = int(options.get("batchLines", BATCH_LINES))

    def partitions(self) -> Sequence[InputPartition]:
        archives = sorted({archive for archive, _ in self.requests})
        with ThreadPoolExecutor(OPEN_ARCHIVES) as pool:
            members = dict(zip(archives, pool.map(member_names, archives)))
        for archive, member in self.requests:
            if member not in members[archive]:
                raise MissingMember(f"member {member!r} not found in archive {archive!r}")
        return [MemberPartition(*request) for request in self.requests]

    def read(self, partition: MemberPartition):
        import pyarrow as pa

        schema = pa.schema([("arquivo", pa.string()), ("num_linha", pa.int64()),
                            ("conteudo", pa.binary())])
        number = 0
        batch: list[bytes] = []
        with open_archive(partition.archive) as zf, zf.open(partition.member) as stream:
            for line in iter_lines(stream):
                batch.append(line)
                if len(batch) >= self.batch_lines:
                    yield _batch(pa, schema, partition.member, number, batch)
                    number += len(batch)
                    batch = []
        if batch:
            yield _batch(pa, schema, partition.member, number, batch)


def _batch(pa, schema, member: str, start: int, lines: list[bytes]):
    n = len(lines)
    return pa.RecordBatch.from_arrays(
        [pa.array([member] * n, pa.string()),
         pa.array(range(start + 1, start + n + 1), pa.int64()),
         pa.array(lines, pa.binary())], schema=schema)


class ZipMemberLinesSource(DataSource):
    """``spark.read.format("zip_member_lines").option("requests", json)``: lines of
    each requested (archive path, member name) pair."""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def schema(self) -> str:
        return LINES_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return ZipMemberLinesReader(self.options)


def read_zipped_csv(spark: SparkSession, requests: Sequence[tuple[str, str]]) -> DataFrame:
    """Lines (arquivo, num_linha from 1, conteudo bytes) of each requested member.

    ``requests`` lists (archive path, member name) pairs. Paths are absolute or
    addresses, and must be readable from the executors.
    """
    spark.dataSource.register(ZipMemberLinesSource)
    return (spark.read.format(FORMAT_NAME)
            .option("requests", json.dumps([list(r) for r in requests]))
            .load())


def read_zipped_records(spark: SparkSession, requests: Sequence[tuple[str, str]],
                        layout: Sequence[str]) -> DataFrame:
    """Records of requested ZIP members, their fields named by ``layout``.

    Lines are split as delimited text and named by position; a member holding a line of
    another width fails the read, naming the member and its first such line. Members are
    decompressed once, into a scratch table that every later step reads. Positions:
    ``arquivo`` is the member, ``linha`` the line number and ``recebido_em`` is NULL, so
    file order is (arquivo, linha).
    """
    from pyspark.sql import functions as F

    from registrolake.operators.layout import apply_layout, read_delimited
    from registrolake.session import stored_copy

    split = stored_copy(read_delimited(read_zipped_csv(spark, requests)), "members")
    rows, rejected = apply_layout(split, tuple(layout), prefix="")
    bad = rejected.orderBy("arquivo").limit(1).collect()
    if bad:
        raise ValueError(f"member {bad[0]['arquivo']!r} has a line of the wrong width: "
                         f"line {bad[0]['primeira_linha']}")
    return (rows.withColumnRenamed("num_linha", "linha")
            .withColumn("recebido_em", F.lit(None).cast("timestamp_ntz")))
