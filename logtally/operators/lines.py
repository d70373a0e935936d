"""Operators over shipped log files: read, number, cut and relabel lines.

Input rows are ``(file_name, byte_offset, line)``; a file's lines are in
``byte_offset`` order. Numbering lines is a running count per file, and one
file can hold a third of all lines, so a window over a whole file would put
that third in one task. Instead each file is cut into fixed byte ranges
(*chunks*): a small aggregate counts the lines of every chunk, a window over
those per-chunk counts (a few rows per file) gives each chunk its starting
line number, and the per-line window runs within one chunk only. The result
is exact and no task sees more than one chunk of one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.logformat import has_status, replace_status, strip_trailing_cr

# Byte range of one numbering chunk; a chunk holds at most this many bytes of lines.
CHUNK_BYTES = 1 << 26

# Partitions of a topic that files are published to.
TOPIC_PARTITIONS = 64

DEMO_LINES = 5000
RELABEL_EVERY = 10
RELABEL_FROM = 200
RELABEL_TO = 404


def read_log_files(lines: DataFrame) -> DataFrame:
    """``(file_name, byte_offset, line)`` with one trailing carriage return removed."""
    return lines.select("file_name", "byte_offset", strip_trailing_cr(F.col("line")).alias("line"))


def number_lines(
    lines: DataFrame,
    flag: str | None = None,
    max_line_no: int | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add ``line_no``, the 1-based position of each line in its file.

    With ``flag`` (a 0/1 int column) also add ``flag_no``, the running count of
    flagged lines up to and including each line. With ``max_line_no`` only
    lines up to that number are kept, and whole chunks past it are dropped
    before the per-line window runs.
    """
    chunked = lines.withColumn("_chunk", F.expr(f"byte_offset div {chunk_bytes}"))
    aggs = [F.count("*").alias("_n")]
    if flag:
        aggs.append(F.sum(flag).alias("_f"))
    per_chunk = chunked.groupBy("file_name", "_chunk").agg(*aggs)
    earlier = Window.partitionBy("file_name").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = [F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_lines_before")]
    if flag:
        starts.append(F.coalesce(F.sum("_f").over(earlier), F.lit(0)).alias("_flags_before"))
    chunk_starts = per_chunk.select("file_name", "_chunk", *starts)
    if max_line_no is not None:
        chunk_starts = chunk_starts.where(F.col("_lines_before") < max_line_no)

    joined = chunked.join(chunk_starts, ["file_name", "_chunk"])
    within = Window.partitionBy("file_name", "_chunk").orderBy("byte_offset")
    out = joined.withColumn("line_no", (F.col("_lines_before") + F.row_number().over(within)).cast("bigint"))
    if flag:
        running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = out.withColumn("flag_no", (F.col("_flags_before") + F.sum(flag).over(running)).cast("bigint"))
    if max_line_no is not None:
        out = out.where(F.col("line_no") <= max_line_no)
    return out.drop("_chunk", "_lines_before", "_flags_before")


def numbered_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` for every line of every file."""
    return number_lines(read_log_files(lines)).select("file_name", "line_no", "line")


def first_lines(lines: DataFrame, n: int = DEMO_LINES, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The first ``n`` lines of each file, in file order; shorter files whole."""
    return number_lines(read_log_files(lines), max_line_no=n, chunk_bytes=chunk_bytes).select("file_name", "line_no", "line")


def relabel_every_nth(
    lines: DataFrame,
    every: int = RELABEL_EVERY,
    from_status: int = RELABEL_FROM,
    to_status: int = RELABEL_TO,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Rewrite the status of every ``every``-th valid ``from_status`` line of each file.

    Lines are counted in file order; only valid lines whose status equals
    ``from_status`` count, and only their three status digits change. Returns
    ``(file_name, line_no, line, relabeled)``.
    """
    text = read_log_files(lines)
    hits = text.withColumn("_hit", has_status(F.col("line"), from_status).cast("int"))
    numbered = number_lines(hits.select("file_name", "byte_offset", "line", "_hit"), flag="_hit", chunk_bytes=chunk_bytes)
    return _relabel(numbered, every, to_status)


def _relabel(numbered: DataFrame, every: int, to_status: int) -> DataFrame:
    """Rewrite the status of each line with ``_hit`` 1 whose ``flag_no`` is a multiple of ``every``."""
    relabeled = (F.col("_hit") == 1) & (F.col("flag_no") % every == 0)
    return numbered.select(
        "file_name",
        "line_no",
        F.when(relabeled, replace_status(F.col("line"), f"{to_status:03d}")).otherwise(F.col("line")).alias("line"),
        relabeled.alias("relabeled"),
    )


def prepare_demo_log(
    lines: DataFrame,
    n_lines: int = DEMO_LINES,
    every: int = RELABEL_EVERY,
    from_status: int = RELABEL_FROM,
    to_status: int = RELABEL_TO,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Cut each file to its first ``n_lines`` lines, then relabel every ``every``-th ``from_status``.

    Only the lines that stay are matched with the log format. They are few for
    each file, so one running count per file numbers them.
    """
    kept = first_lines(lines, n_lines, chunk_bytes).withColumn("_hit", has_status(F.col("line"), from_status).cast("int"))
    so_far = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _relabel(kept.withColumn("flag_no", F.sum("_hit").over(so_far)), every, to_status)


def write_text_per_file(numbered: DataFrame, out_dir: str) -> None:
    """Write ``(file_name, line_no, line)`` as one text file per input file, in line order.

    Each input file lands in its own ``file_name=...`` folder. A file goes
    through one writer task, so use this for bounded files such as demo cuts.
    """
    (
        numbered.repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
        .write.mode("overwrite")
        .partitionBy("file_name")
        .text(out_dir)
    )


def log_feed_messages(lines: DataFrame) -> DataFrame:
    """Raw-topic messages for every line: ``(file_name, key, value)``.

    ``file_name`` names the producer, ``key`` is the 1-based line number as a
    32-bit int and ``value`` the line; nothing is parsed or dropped.
    """
    return numbered_lines(lines).select("file_name", F.col("line_no").cast("int").alias("key"), F.col("line").alias("value"))


def unsent_messages(messages: DataFrame, sent: DataFrame) -> DataFrame:
    """The feed messages whose ``(file_name, key)`` is not in ``sent``.

    A file that was sent up to some line goes on after it, so no line before
    it is compared. Only files with gaps, which a job that failed while it
    finished can leave, are compared line by line.
    """
    files = sent.groupBy("file_name").agg(F.max("key").alias("last"), F.count_distinct("key").alias("n"))
    files = files.select("file_name", F.when(F.col("last") == F.col("n"), F.col("last")).otherwise(0).alias("upto"))
    rest = messages.join(files, "file_name", "left").where(F.col("key") > F.coalesce("upto", F.lit(0))).drop("upto")
    with_gaps = sent.join(files.where("upto = 0"), "file_name", "left_semi").select("file_name", "key")
    return rest.join(with_gaps, ["file_name", "key"], "left_anti").select(*messages.columns)


def number_text_lines(text: DataFrame) -> DataFrame:
    """Number the lines of text files: ``(file_name, line_no, line)``, carriage returns of CRLF files removed.

    ``text`` comes from :func:`logtally.sources.tables.read_text_lines`. Tasks
    read splits of files; each split counts its lines, and the counts of a
    file's earlier splits give the number of its first line. So a file of any
    size is numbered by many tasks.
    """
    split = ["file_name", "split"]
    counts = text.groupBy(*split).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_name").orderBy("split")) - F.col("n")
    starts = counts.select(*split, before.alias("before"))
    place = F.row_number().over(Window.partitionBy(*split).orderBy("place"))
    return text.join(starts, split).select("file_name", (F.col("before") + place).alias("line_no"), strip_trailing_cr(F.col("line")).alias("line"))


def next_offsets(spark: SparkSession, topic_dir: str, topic: str) -> DataFrame:
    """``(partition, base)``: the offset after the newest of each partition of a topic folder; no rows for a new one."""
    place = spark._jvm.org.apache.hadoop.fs.Path(topic_dir)
    if not place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
        return spark.createDataFrame([], "partition int, base bigint")
    landed = spark.read.schema("topic string, partition int, offset bigint").parquet(topic_dir)
    return landed.where(F.col("topic") == topic).groupBy("partition").agg((F.max("offset") + 1).alias("base"))


def raw_topic_rows(messages: DataFrame, topic: str, bases: DataFrame) -> DataFrame:
    """Raw-topic rows for feed messages, with their ``file_name``.

    A file always goes to the same partition, chosen by hash. Offsets follow
    ``bases``, file by file and in line order; the windows run over one row
    per file. The join on the file is with that small table, so a file that
    holds most lines stays spread.
    """
    partition = F.pmod(F.hash("file_name"), F.lit(TOPIC_PARTITIONS)).cast("int")
    span = (F.max("key") - F.min("key") + 1).cast("bigint")
    files = messages.groupBy("file_name").agg(span.alias("n"), F.min("key").alias("first_key")).withColumn("partition", partition)
    earlier = F.sum("n").over(Window.partitionBy("partition").orderBy("file_name")) - F.col("n")
    files = files.withColumn("earlier", earlier).join(bases, "partition", "left")
    shift = F.coalesce("base", F.lit(0)) + F.col("earlier") - F.col("first_key")
    files = files.select("file_name", "partition", shift.alias("shift"))
    return messages.join(files, "file_name").select(
        "file_name",
        F.lit(topic).alias("topic"),
        "partition",
        (F.col("shift") + F.col("key")).cast("bigint").alias("offset"),
        "key",
        "value",
        F.localtimestamp().alias("timestamp"),
    )
