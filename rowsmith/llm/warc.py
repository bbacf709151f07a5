"""Web archives (WARC) on any storage that Spark reaches, and a fixity audit that compares two replicas.

Each record is stored as a gzip member of its own, so a damaged byte spoils one record and the rest of its file stays readable.

The audit builds a tree over each replica: hashes of records as they are stored, of ranges of offsets, of files, of groups of files, and a
root. A node covers its children in order. Only the roots are compared at first, and then only the children of
nodes that differ, down to the damaged records. Nodes are small, so replicas can be compared by their trees alone.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.llm.store import CHUNK_BYTES, in_chunks, stored

BETWEEN = b"\r\n\r\n"
#: How each written member begins: deflate, no name, no time, unknown system.
MEMBER = b"\x1f\x8b\x08\0\0\0\0\0\0\xff"
#: Header of any gzip member, and a member without content.
ANY_MEMBER = re.compile(rb"\x1f\x8b\x08[\0-\x1f].{4}[\0\2\4][\0-\x0d\xff]", re.DOTALL)
EMPTY_MEMBER = b"\x1f\x8b\x08\0\0\0\0\0\0\3\3\0" + bytes(8)
#: Bytes of a file that one node covers, and how many groups the files are dealt to.
RANGE_BYTES, GROUPS = 1 << 18, 256


def warc_record(record_id: Column, uri: Column, payload: Column, date: str = "2026-01-01T00:00:00Z") -> Column:
    """A ``resource`` record without its closing empty lines. Null fields count as empty; line breaks in a header become spaces.

    ``payload`` is text or binary; its bytes stay as they are.
    """

    def line(value: Column) -> Column:
        return F.regexp_replace(F.coalesce(value.cast("string"), F.lit("")), r"[\r\n]+", " ")

    body = F.coalesce(payload.cast("string"), F.lit(""))
    head = [("WARC-Type", F.lit("resource")), ("WARC-Record-ID", F.concat(F.lit("<urn:record:"), line(record_id), F.lit(">"))), ("WARC-Target-URI", line(uri)), ("WARC-Date", F.lit(date)), ("Content-Type", F.lit("text/html")), ("Content-Length", F.octet_length(body).cast("string"))]
    return F.concat(F.lit("WARC/1.1\r\n"), *(part for name, value in head for part in (F.lit(f"{name}: "), value, F.lit("\r\n"))), F.lit("\r\n"), body)


def compress_records(records: DataFrame) -> DataFrame:
    """The first column of ``records`` (see ``warc_record``) as ``value``: one gzip member for each record, closing empty lines included.

    Other columns stay as they are.
    """
    rest = records.columns[1:]

    def members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "value"):
            found = []
            for record in batch.column(0):
                data = record.as_py() + BETWEEN
                deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
                found.append(b"".join([MEMBER, deflate.compress(data), deflate.flush(), zlib.crc32(data).to_bytes(4, "little"), (len(data) % 2**32).to_bytes(4, "little")]))
            yield pa.record_batch([pa.array(found, pa.binary()), *batch.columns[1:]], ["value", *rest])

    rows = records.toDF("value", *rest).withColumn("value", F.col("value").cast("binary"))
    return rows.mapInArrow(members, rows.schema)


def write_members(members: DataFrame, path: str) -> None:
    """Write gzip members (see ``compress_records``) one after the other, one file for each partition."""
    # Spark ends each value with a separator. A member ends with the high byte of its length, which is zero below 16 MB, so that
    # byte is the separator; longer members are followed by an empty one.
    value = F.col("value")
    closed = F.when(F.substring(value, -1, 1) == F.lit(b"\0"), value).otherwise(F.concat(value, F.lit(EMPTY_MEMBER)))
    members.select(F.substr(closed, F.lit(1), F.octet_length(closed) - 1).cast("string").alias("value")).write.option("lineSep", "\0").text(path)


def write_warc(records: DataFrame, path: str) -> None:
    """Write the one column of ``records`` (see ``warc_record``) as WARC files with one gzip member for each record."""
    write_members(compress_records(records), path)


def _cut(data: bytes) -> Iterator[tuple[int, int, bytes, bytes, bool]]:
    """Records of uncompressed bytes by their Content-Length: start, end, head, payload, whole.

    Where a record does not end as its header states, the next version line ends it.
    """
    at = 0
    while at < len(data):
        body = data.find(BETWEEN, at) + len(BETWEEN)
        length = re.search(rb"(?im)^Content-Length:[ \t]*(\d+)[ \t]*\r?$", data[at:body]) if body >= len(BETWEEN) else None
        last = body + int(length[1]) if length else -1
        whole = length is not None and data.startswith(b"WARC/", at) and (last == len(data) or data.startswith(BETWEEN, last))
        if not length or not (last == len(data) or data.startswith(BETWEEN, last)):
            last = data.find(BETWEEN + b"WARC/", at)
            if last < 0:
                last = len(data) - len(BETWEEN) * data.endswith(BETWEEN)
            body = min(body, last) if body >= len(BETWEEN) else last
        end = min(last + len(BETWEEN), len(data))
        yield at, end, data[at:body], data[body:last], whole
        at = end


def _inflated(raw: bytes, at: int) -> tuple[bytes, int]:
    """Content of the member that starts at ``at``, and where it ends; raises ``zlib.error`` if it is damaged or cut off."""
    inflate, found, step = zlib.decompressobj(31), [], 1 << 16
    while not inflate.eof:
        if at >= len(raw):
            raise zlib.error("member without an end")
        found.append(inflate.decompress(raw[at : at + step]))
        at += step
    return b"".join(found), min(at, len(raw)) - len(inflate.unused_data)


def _readable(member: bytes) -> bytes:
    """What can be read of a damaged member, up to the damage; its header may be the damaged part."""
    for bits, first in ((31, 0), (-15, len(MEMBER))):
        inflate, found = zlib.decompressobj(bits), []
        try:
            for at in range(first, len(member), 64):
                found.append(inflate.decompress(member[at : at + 64]))
        except zlib.error:
            pass
        if any(found):
            return b"".join(found)
    return b""


def _stored_records(raw: bytes, zipped: bool) -> Iterator[tuple[int, str, bytes, bytes, bool]]:
    """Records of stored bytes: size and hash as stored, head, payload, whole. The sizes add up to all bytes."""
    if not zipped:
        for start, end, head, payload, whole in _cut(raw):
            yield end - start, hashlib.sha256(raw[start:end]).hexdigest(), head, payload, whole
        return
    at = 0
    while at < len(raw):
        try:
            (data, end), sound = _inflated(raw, at), True
        except zlib.error:
            sound = False
            after = ANY_MEMBER.search(raw, at + 1)
            end = after.start() if after else len(raw)
            data = _readable(raw[at:end])
        if raw.startswith(EMPTY_MEMBER, end):
            end += len(EMPTY_MEMBER)
        digest = hashlib.sha256(raw[at:end]).hexdigest()
        records = list(_cut(data)) or [(0, 0, b"", b"", False)]
        for n, (start, stop, head, payload, whole) in enumerate(records):
            # records that share a member are told apart by their own bytes
            own = digest if len(records) == 1 else hashlib.sha256(data[start:stop]).hexdigest()
            yield 0 if n else end - at, own, head, payload, whole and sound
        at = end


def _field(head: bytes, name: bytes) -> str | None:
    found = re.search(rb"(?im)^" + name + rb":[ \t]*([^\r\n]*)\r?\n", head)
    return found[1].decode("utf-8", "replace") if found else None


def read_warc(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """Records of all files below ``path``: ``file, place, record_id, uri, payload, whole, size, digest``.

    Files are plain or gzipped, of any WARC version. ``place`` orders the records of a file. ``whole`` is false where a record is damaged
    or its payload does not have the length its header states; ``record_id`` is then null or may be wrong. ``payload`` holds the
    stored bytes (cast it to binary for other encodings than UTF-8) and is null without ``payloads``. ``size`` and ``digest`` (SHA-256) are those of the record as stored.
    ``file`` is the name without the folder and without the random part that Spark gives to each write.

    Files of ``write_warc`` are read in pieces; any other file has to fit into the memory of a task.
    """
    name, block = F.col("_metadata.file_name").alias("name"), F.col("_metadata.file_block_start").alias("block")
    pieces = F.col("_metadata.file_name").rlike(r"^part-.*\.txt$")
    # the separator is the start of a member; the encoding applies to it alone, values keep their bytes
    own = spark.read.option("recursiveFileLookup", True).option("encoding", "ISO-8859-1").option("lineSep", MEMBER.decode("latin-1")).text(path).where(pieces)
    own = own.select(name, block, F.monotonically_increasing_id().alias("at"), F.concat(F.lit(MEMBER), F.col("value").cast("binary")).alias("content")).where(F.octet_length("content") > len(MEMBER))
    other = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).where(~pieces).select(name, F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("at"), "content")
    schema = "name string, block long, at long, part long, record_id string, uri string, payload binary, whole boolean, size long, digest string"

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.binary(), pa.bool_(), pa.int64(), pa.string()]
        names = [part.split()[0] for part in schema.split(", ")]
        rows, held = [], 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for file, start, at, content in zip(*batch.columns):
                raw, place = content.as_py(), (file.as_py(), start.as_py(), at.as_py())
                for part, (size, digest, head, payload, whole) in enumerate(_stored_records(raw, raw.startswith(MEMBER[:3]) or place[0].endswith(".gz"))):
                    rows.append((*place, part, _field(head, b"WARC-Record-ID"), _field(head, b"WARC-Target-URI"), payload if payloads else None, whole, size, digest))
                    held += len(payload) if payloads else 0
                    if held > CHUNK_BYTES or len(rows) >= 10_000:
                        yield batch_of(rows)
                        rows, held = [], 0
        if rows:
            yield batch_of(rows)

    file = F.regexp_replace("name", r"-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", "").alias("file")
    return own.union(other).mapInArrow(records, schema).select(file, F.struct("block", "at", "part").alias("place"), "record_id", "uri", F.col("payload").cast("string").alias("payload"), "whole", "size", "digest")


def _node(order: str, digest: str) -> Column:
    """Hash of the children's hashes in order."""
    return F.sha2(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, digest))), lambda child: child[digest]), "").cast("binary"), 256)


class FixityTree:
    """The tree of one replica; each level is a stored table."""

    def __init__(self, records: DataFrame):
        order = Window.partitionBy("file").orderBy("place")
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        # damage can turn an id into another one
        leaves = records.select("file", "place", F.when(F.col("whole"), F.col("record_id")).alias("record_id"), F.col("record_id").alias("stated"), "digest", "size", F.row_number().over(order).alias("number"))
        leaves = leaves.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)))
        # the last record before it whose id is certain
        leaves = leaves.withColumn("known", F.last(F.when(F.col("record_id").isNotNull(), F.struct("record_id", "number")), ignorenulls=True).over(before))
        self.records = stored(leaves.select("file", "record_id", "stated", "digest", "size", "offset", "number", "known", F.floor(F.col("offset") / RANGE_BYTES).alias("range")), "warc_records")
        self.ranges = stored(self.records.groupBy("file", "range").agg(_node("number", "digest").alias("digest")), "warc_ranges")
        self.files = stored(self.ranges.groupBy("file").agg(_node("range", "digest").alias("digest")).withColumn("group", F.pmod(F.hash("file"), F.lit(GROUPS))), "warc_files")
        self.groups = self.files.groupBy("group").agg(_node("file", "digest").alias("digest"))

    def root(self) -> str:
        return self.groups.agg(_node("group", "digest").alias("digest")).first()["digest"]

    def names_from(self, other: FixityTree) -> DataFrame:
        """Ids for damaged records: ``file, number, name``.

        It is the id that ``other`` has at the same place, counted from the last sound record before it.
        """
        lost = self.records.where(F.col("record_id").isNull()).select("file", "number", F.col("known.record_id").alias("near"), F.coalesce("known.number", F.lit(0)).alias("from"))
        anchors = other.records.select("file", F.col("record_id").alias("near"), F.col("number").alias("there"))
        places = lost.join(anchors, ["file", "near"], "left").where(F.col("near").isNull() | F.col("there").isNotNull())
        places = places.select("file", F.col("number").alias("own"), (F.coalesce("there", F.lit(0)) + F.col("number") - F.col("from")).alias("number"))
        found = places.join(other.records.select("file", "number", "record_id"), ["file", "number"])
        return found.groupBy("file", F.col("own").alias("number")).agg(F.min_by("record_id", F.abs(F.col("number") - F.col("own"))).alias("name"))


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Where two replicas, as ``read_warc`` gives them, differ: ``file, record_id, status, offset, replica_offset, digest, replica_digest``.

    ``status`` is ``changed``, ``missing`` (from the replica) or ``added``. Records that only moved, because one before them changed its
    length, are not reported. Two empty replicas are equal. Copies of one record in a file are told apart by their order.
    A damaged record is taken for the one at its place in the other replica.
    """
    one, two = FixityTree(original), FixityTree(replica)

    def differing(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
        both = a.select(*keys, "digest").join(b.select(*keys, F.col("digest").alias("other")), keys, "full")
        return both.where(~F.col("digest").eqNullSafe(F.col("other"))).select(*keys)

    if one.root() == two.root():
        groups = one.groups.select("group").limit(0)
    else:
        groups = differing(one.groups, two.groups, ["group"])
    files = differing(*(tree.files.join(groups, "group", "left_semi") for tree in (one, two)), ["file"])
    ranges = stored(differing(*(tree.ranges.join(files, "file", "left_semi") for tree in (one, two)), ["file", "range"]), "warc_differing")

    def suspects(tree: FixityTree, other: FixityTree) -> DataFrame:
        rows = tree.records.join(ranges, ["file", "range"], "left_semi").join(tree.names_from(other), ["file", "number"], "left")
        rows = rows.select("file", F.coalesce("record_id", "name", "stated", F.lit("")).alias("record_id"), F.col("record_id").isNull().alias("lost"), "offset", "number", "digest")
        copy = F.row_number().over(Window.partitionBy("file", "record_id").orderBy("lost", "number")).alias("copy")
        return rows.select("file", "record_id", copy, "offset", "digest")

    left, right = suspects(one, two), suspects(two, one)
    right = right.withColumnsRenamed({"offset": "replica_offset", "digest": "replica_digest"})
    status = F.when(F.col("replica_digest").isNull(), "missing").when(F.col("digest").isNull(), "added").otherwise("changed")
    found = left.join(right, ["file", "record_id", "copy"], "full").where(~F.col("digest").eqNullSafe(F.col("replica_digest")))
    return found.select("file", "record_id", status.alias("status"), "offset", "replica_offset", "digest", "replica_digest")
