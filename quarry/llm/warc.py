"""Web archives (WARC) and a globally ordered index of their captures.

Records are written as text files whose separator is the blank line that ends each record, so any file
system that Spark writes to can hold them. Payloads that occur before are written as revisits without
their content. The index is merged from runs: each archive's captures are sorted where they are read,
and for each range of URL keys a loser tree merges the runs' parts into one order by key and time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import fresh_path, materialize

#: Shorter payloads are always written in full.
LEAST_REVISIT_BYTES = 100
_LINE = "\r\n"


def url_key(url: str | Column) -> Column:
    """Sort key of a URL: host names from the top-level domain down, then the rest, in lower case without scheme.

    ``http://www.example.com/a?b`` becomes ``com,example,www)/a?b``. Null URLs have an empty key.
    """
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    key = F.concat(F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ","), F.lit(")"), F.lower(rest))
    return F.coalesce(F.when(F.instr(url, "://") > 0, key).otherwise(F.lower(url)), F.lit(""))


def _capture_rows(pages: DataFrame) -> DataFrame:
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    at = F.col("captured_at").cast("timestamp") if "captured_at" in pages.columns else F.lit(0).cast("timestamp")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), at.alias("captured_at"), payload.alias("payload"))
    return rows.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha2(F.col("payload").cast("binary"), 256)})


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> str:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``, and ``captured_at`` if it has one).

    Of rows with equal payloads of at least ``least_revisit_bytes``, the one with the smallest ``page_id``
    is a response (all its rows, if the id is repeated) and the others revisit it. Null HTML is an empty
    payload; a missing time is the epoch. Returns the archives' record separator, which the reader needs.
    """
    rows = _capture_rows(pages)
    ids = rows.filter((F.col("payload_bytes") >= least_revisit_bytes) & F.col("page_id").isNotNull())
    # Digests are counted before any payload moves. As a stored table, their first pages can be joined with
    # skewed payloads split over tasks.
    firsts = ids.groupBy("payload_digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1")
    firsts = materialize(firsts.select("payload_digest", "first_id"), fresh_path(pages.sparkSession, "first-pages"))
    rows = rows.join(firsts, "payload_digest", "left")
    revisit = (F.col("payload_bytes") >= least_revisit_bytes) & (F.coalesce("page_id", F.lit(2**63 - 1)) > F.col("first_id"))
    revisit = F.coalesce(revisit, F.lit(False))

    info = f"WARC/1.1{_LINE}WARC-Warcinfo-ID: <urn:uuid:{uuid.uuid4()}>{_LINE}"
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(_LINE))
    clean = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    of_page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    record = F.concat(
        F.lit(info),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", of_page("page_id")),
        F.when(F.col("url").isNotNull(), field("WARC-Target-URI", clean)).otherwise(""),
        field("WARC-Date", F.date_format(F.to_utc_timestamp("captured_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        F.when(revisit, F.concat(field("WARC-Refers-To", of_page("first_id")), field("WARC-Payload-Length", F.col("payload_bytes").cast("string")))).otherwise(""),
        field("Content-Length", F.when(revisit, "0").otherwise(F.col("payload_bytes").cast("string"))),
        F.lit(_LINE),
        F.when(revisit, "").otherwise(F.col("payload")),
    )
    rows.select(record.alias("value")).write.option("lineSep", _LINE * 2).option("compression", "gzip").text(path)
    return info


def read_archives(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """The captures in archives of :func:`write_archives`.

    Sizes and digests of responses are taken from the payload that was read. A record whose length isn't
    the one in its header fails the query.
    """
    text = spark.read.option("lineSep", separator).text(path).filter(F.col("value") != "")
    head, body = F.substring_index("value", _LINE * 2, 1), F.expr(r"substring(value, instr(value, '\r\n\r\n') + 4)")
    rows = text.select(F.concat(F.lit(_LINE), head, F.lit(_LINE)).alias("head"), body.alias("body"))
    get = lambda name: F.nullif(F.regexp_extract("head", rf"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))
    payload = F.expr("left(body, length(body) - 4)")  # without the blank line that ends the record
    rows = rows.withColumn("payload", payload).withColumns({"size": F.octet_length("payload").cast("long"), "length": get("Content-Length").cast("long")})
    revisit = get("WARC-Type") == "revisit"
    checked = F.when(F.col("size") != F.col("length"), F.raise_error(F.lit("damaged archive record"))).otherwise(F.col("size"))
    page = lambda name: F.regexp_extract("head", rf"\r\n{name}: <urn:page:(-?\d+)>", 1)
    return rows.select(
        F.nullif(page("WARC-Record-ID"), F.lit("")).cast("long").alias("page_id"),
        F.regexp_extract("head", r"\r\nWARC-Target-URI: ([^\r]*)\r\n", 1).alias("url"),
        F.to_timestamp(get("WARC-Date"), "yyyy-MM-dd'T'HH:mm:ssX").alias("captured_at"),
        F.when(revisit, get("WARC-Payload-Length").cast("long")).otherwise(checked).alias("payload_bytes"),
        F.when(revisit, F.substring(get("WARC-Payload-Digest"), 8, 64)).otherwise(F.sha2(F.col("payload").cast("binary"), 256)).alias("payload_digest"),
        get("WARC-Type").alias("record_type"),
        F.nullif(page("WARC-Refers-To"), F.lit("")).cast("long").alias("refers_to"),
    )


def merge_runs(runs: list[list]) -> Iterator:
    """Merge sorted lists with a loser tree: one comparison a level for each item, equal items in list order.

    ``tree[i]`` holds the run that lost at inner node ``i``; the overall winner is taken and its next
    item plays against the losers on its way up.
    """
    k = max(len(runs), 1)
    heads = [iter(r) for r in runs] or [iter(())]
    end = object()
    now = [next(h, end) for h in heads]
    beats = lambda a, b: now[a] is not end and (now[b] is end or (now[a], a) < (now[b], b))
    tree, winner = [0] * k, list(range(-k, k))  # leaves are nodes k to 2k - 1
    for node in range(k - 1, 0, -1):
        a, b = winner[2 * node], winner[2 * node + 1]
        winner[node], tree[node] = (a, b) if beats(a, b) else (b, a)
    best = winner[1] if k > 1 else 0
    while now[best] is not end:
        yield now[best]
        now[best] = next(heads[best], end)
        node = (best + k) // 2
        while node:
            if beats(tree[node], best):
                best, tree[node] = tree[node], best
            node //= 2


def merged_index(captures: DataFrame, partitions: int | None = None) -> DataFrame:
    """All ``captures`` ordered by URL key, time and page across the whole result.

    ``captures`` is stored in runs, each sorted where its archive was read. Ranges of the full sort key go
    to tasks, so a URL with very many captures is spread too. There the parts of the runs are merged.
    ``index_part`` and ``index_place`` number the captures in their global order. An empty table gives no rows.
    """
    spark = captures.sparkSession
    order = ["url_key", "captured_at", "page_id"]
    keyed = captures.withColumn("url_key", url_key("url")).withColumn("run", F.spark_partition_id())
    runs = materialize(keyed.sortWithinPartitions(*order), fresh_path(spark, "capture-runs"))
    names = [*order, "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    target = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[pa.RecordBatch]] = {}
        for batch in batches:
            for run in set(batch["run"].to_pylist()):
                parts.setdefault(run, []).append(batch.filter(pa.compute.equal(batch["run"], run)))
        if not parts:
            return
        table = pa.Table.from_batches([b for run in sorted(parts) for b in parts[run]])
        keys = list(zip(*(table[c].to_pylist() for c in ("url_key", "time", "page")), range(len(table)), strict=True))
        lists, first = [], 0
        for run in sorted(parts):
            n = sum(map(len, parts[run]))
            # Blocks of a run may have arrived in another order than they were sent.
            lists.append(sorted(keys[first : first + n]))
            first += n
        merged = table.take(pa.array([key[-1] for key in merge_runs(lists)])).select([*names, "index_part"])
        yield from merged.append_column("index_place", pa.array(range(len(merged)), pa.int64())).to_batches(max_chunksize=10_000)

    ranged = runs.select(*names, "run", F.unix_micros("captured_at").alias("time"), F.coalesce("page_id", F.lit(-(2**63))).alias("page"))
    ranged = ranged.repartitionByRange(target, "url_key", "time", "page").withColumn("index_part", F.spark_partition_id())
    kinds = {f.name: f.dataType.simpleString() for f in runs.schema}
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in names) + ", index_part int, index_place long"
    return ranged.mapInArrow(merge, schema)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives, read them back and return the merged index of their captures."""
    spark = pages.sparkSession
    path = fresh_path(spark, "archives")
    separator = write_archives(pages, path)
    return merged_index(read_archives(spark, path, separator))
