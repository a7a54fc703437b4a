"""Fixity audit of WARC archives with Merkle trees.

Every record is hashed; the hashes of the records that start in one range of
offsets are hashed together, then those of the ranges of one file. Files are
dealt into groups and groups into sections, whose hashes make up the root. Two
replicas with equal roots are equal. Otherwise only the children of nodes that
differ are compared, level by level, down to the damaged records.

Each level is a small table, written once per replica, so that an audit is a
chain of small joins and reads no archived bytes at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayer.llm.storage import stored

#: Bytes per range of offsets.
RANGE = 1 << 20
#: The root has up to 2 ** BITS sections, and each section as many groups of files.
BITS = 10


def warc_record(uri: Column, payload: Column, date: str = "1970-01-01T00:00:00Z") -> Column:
    """A WARC resource record as text; a null counts as empty.

    The record's id is made from its uri, date and payload, so that archiving the
    same page again gives the same bytes.
    """
    uri, body = (F.coalesce(c.cast("string"), F.lit("")) for c in (uri, payload))
    digest = F.md5(F.concat_ws("\n", uri, F.lit(date), body).cast("binary"))
    uuid = F.concat_ws("-", *[F.substring(digest, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), uuid, F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), uri,
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body), F.lit("\r\n\r\n"),
    )
    return F.concat(head, body, F.lit("\r\n\r\n"))


def record_hashes(records: DataFrame, range_bytes: int = RANGE) -> DataFrame:
    """The leaves of a tree: ``file``, ``range``, ``offset``, ``length`` and ``hash``.

    ``records`` has ``file``, ``offset`` and ``record`` (text or binary). A null
    record counts as empty; rows without a file or an offset belong to no
    place and are left out.
    """
    data = F.coalesce(F.col("record").cast("binary"), F.lit("").cast("binary"))
    return records.where("file IS NOT NULL AND offset IS NOT NULL").select(
        "file", F.floor(F.col("offset") / range_bytes).alias("range"), F.col("offset").cast("long").alias("offset"),
        F.octet_length(data).cast("long").alias("length"), F.sha2(data, 256).alias("hash"),
    )


def archive_pages(pages: DataFrame, file_pages: int = 100, range_bytes: int = RANGE) -> DataFrame:
    """The leaves of pages archived in ``page_id`` order, so many ids to a file.

    Records are hashed where they are read; only their hashes and lengths are
    then put in order to find the offsets. Pages without an id are left out;
    pages that share one follow each other in order of their hashes.
    """
    record = warc_record(F.col("url"), F.col("html")).cast("binary")
    hashed = pages.where("page_id IS NOT NULL").select(
        F.col("page_id").cast("long").alias("page_id"), F.floor(F.col("page_id") / file_pages).alias("file"),
        F.octet_length(record).cast("long").alias("length"), F.sha2(record, 256).alias("hash"),
    )
    before = Window.partitionBy("file").orderBy("page_id", "hash").rowsBetween(Window.unboundedPreceding, -1)
    placed = hashed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
    return placed.select("file", F.floor(F.col("offset") / range_bytes).alias("range"), "offset", "length", "hash")


def _parents(nodes: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One hash per key over its children's hashes, in order."""
    children = F.sort_array(F.collect_list(F.struct(*order, "hash")))
    joined = F.array_join(F.transform(children, lambda c: F.concat_ws(":", *[c[o] for o in order], c["hash"])), "\n")
    return nodes.groupBy(*keys).agg(F.sha2(joined, 256).alias("hash"))


def merkle_tree(leaves: DataFrame) -> list[DataFrame]:
    """The written levels of a replica's tree, from the root down to the ranges of its files.

    Each has its own key, that of its parent, and ``hash``. A replica without
    records has no root.
    """
    ranges = stored(_parents(leaves, ["file", "range"], ["offset", "length"]), "range-hashes")
    # As text, a file's number has the same group whatever its type.
    group = F.shiftrightunsigned(F.xxhash64(F.col("file").cast("string")), 64 - 2 * BITS)
    files = stored(_parents(ranges, ["file"], ["range"]).withColumn("group", group), "file-hashes")
    groups = stored(_parents(files, ["group"], ["file"]).withColumn("section", F.shiftrightunsigned("group", BITS)), "group-hashes")
    sections = stored(_parents(groups, ["section"], ["group"]).withColumn("root", F.lit(0)), "section-hashes")
    return [stored(_parents(sections, ["root"], ["section"]), "root-hashes"), sections, groups, files, ranges]


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose hash is not the same on both sides."""
    a, b = (side.select(*keys, F.col("hash").alias(name)) for side, name in ((left, "hash_a"), (right, "hash_b")))
    return a.join(b, keys, "full").where(~F.col("hash_a").eqNullSafe(F.col("hash_b"))).select(*keys)


def audit_replicas(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records that differ between two replicas, given their :func:`record_hashes`.

    ``damage`` is ``changed``, ``missing`` (only in the left one) or ``extra``.
    Equal replicas, empty ones too, give no rows. Records repeated at one
    offset are compared as often as they occur.
    """
    root, *below = zip(merkle_tree(left), merkle_tree(right), strict=True)
    parent, differing = ["root"], stored(_differing(*root, ["root"]), "differing-hashes")
    if differing.isEmpty():
        return _damaged_records(left.limit(0), right.limit(0))
    for key, level in zip((["section"], ["group"], ["file"], ["file", "range"]), below, strict=True):
        # Ranges lie in the files that differ, as the last step found them.
        children = [side.join(differing, parent, "left_semi") for side in level]
        parent, differing = key, stored(_differing(*children, key), "differing-hashes")
    return _damaged_records(*[side.join(differing, parent, "left_semi") for side in (left, right)])


def _damaged_records(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare records one by one."""
    counted = [side.groupBy("file", "offset", "length", "hash").agg(F.count("*").alias(name)) for side, name in ((left, "n_left"), (right, "n_right"))]
    apart = counted[0].join(counted[1], ["file", "offset", "length", "hash"], "full").where(~F.col("n_left").eqNullSafe(F.col("n_right")))
    n_left, n_right = (F.coalesce(F.sum(n), F.lit(0)) for n in ("n_left", "n_right"))
    damage = F.when(n_right == 0, "missing").when(n_left == 0, "extra").otherwise("changed")
    lengths = [F.max(F.when(F.col(n).isNotNull(), F.col("length"))).alias(name) for n, name in (("n_left", "length"), ("n_right", "found_length"))]
    return apart.groupBy("file", "offset").agg(damage.alias("damage"), *lengths)
