"""Laws between jobs, and round trips over generated input."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import tables_dir
from logtally.functions.logformat import PARSED_FIELDS, parse_lines, render_line
from logtally.functions.printed import list_entries, map_entries, print_list, print_map
from logtally.plans import store, traffic

# Generated text stays inside what a field may hold: no whitespace, any other character.
FIELD = st.text(alphabet=st.characters(blacklist_characters=" \t\n\x0b\x0c\r", blacklist_categories=("Cs",)), min_size=1, max_size=12)
TIME = st.from_regex(r"\A[A-Za-z0-9_:/]{1,20}[ \t][+-][0-9]{4}\Z")


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(FIELD, FIELD, FIELD, TIME, FIELD, FIELD, FIELD, st.integers(0, 999), st.integers(0, 2**63 - 1)),
        min_size=1,
        max_size=8,
    )
)
def test_render_then_parse_gives_the_fields_back(spark, rows):
    df = spark.createDataFrame(rows, ", ".join(f"{f} {'int' if f == 'status' else 'bigint' if f == 'bytes' else 'string'}" for f in PARSED_FIELDS))
    rendered = df.select(render_line(*[F.col(f) for f in PARSED_FIELDS]).alias("line"))
    parsed = parse_lines(rendered).collect()
    got = [tuple(r[f] for f in PARSED_FIELDS) for r in parsed]
    # The format cannot tell where a field with a quote or bracket ends, so only
    # lines whose fields avoid them must round-trip exactly; the rest may not parse.
    clean = [r for r in rows if not any(c in x for x in r[:7] for c in '"[]')]
    assert all(p.is_valid for p, r in zip(parsed, rows) if r in clean) or not clean
    for r in clean:
        assert r in got


KEY = st.text(alphabet=st.characters(blacklist_characters=" \t\n\x0b\x0c\r", blacklist_categories=("Cs",)), min_size=1, max_size=10)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(entries=st.lists(st.tuples(KEY, st.integers(0, 10**12)), min_size=1, max_size=10))
def test_printed_list_and_map_round_trip(spark, entries):
    df = spark.createDataFrame([(entries,)], "e array<struct<key:string,cnt:bigint>>")
    printed = df.select(print_list(F.col("e")).alias("l"), print_map(F.col("e")).alias("m"))
    back = printed.select(
        F.transform(list_entries(F.col("l")), lambda x: F.struct(x["key"], x["cnt"])).alias("l"),
        F.transform(map_entries(F.col("m")), lambda x: F.struct(x["key"], x["cnt"])).alias("m"),
    ).first()
    assert [tuple(x) for x in back.l] == entries
    # In a map the key is everything before the last '='; keys ending in '=digits' are ambiguous by format.
    assert [tuple(x) for x in back.m] == entries or any("=" in k for k, _ in entries)


def test_reports_agree(spark):
    where = tables_dir("sf0.01")
    counts = {r.dim: r.total for r in traffic.dimension_counts(spark, where).groupBy("dim").agg(F.sum("cnt").alias("total")).collect()}
    n_valid = traffic.valid_requests(spark, where).count()
    assert counts["status"] == counts["host"] == counts["resource"] == n_valid
    n_failed = traffic.error_requests(spark, where).count()
    assert counts["error_resource"] == n_failed
    status_total = traffic.status_counts(spark, where).agg(F.sum("cnt")).first()[0]
    assert status_total == n_valid
    reports = traffic.all_reports(spark, where)
    errors = reports.where("report = 'ResourcesErrors'").select("key", F.col("cnt").alias("e"))
    resources = traffic.resource_counts(spark, where).select(F.col("resource").alias("key"), F.col("cnt").alias("r"))
    assert errors.join(resources, "key").where("e > r").count() == 0


def test_valid_and_invalid_split_the_messages(spark):
    where = tables_dir("odd")
    valid = traffic.valid_requests(spark, where).select("topic", "partition", "offset")
    invalid = traffic.quarantine_invalid_lines(spark, where).select("topic", "partition", "offset")
    parsed = traffic.parse_log(spark, where)
    assert valid.intersect(invalid).count() == 0
    assert valid.count() + invalid.count() == parsed.count()
    summary = traffic.intake_summary(spark, where).where("subscribed").agg(F.sum("n_valid"), F.sum("n_invalid")).first()
    assert (summary[0], summary[1]) == (valid.count(), invalid.count())


def test_replay_ends_at_all_reports_and_never_falls(spark):
    where = tables_dir("sf0.001")
    replay = traffic.replay_reports_by_hour(spark, where)
    last = replay.agg(F.max("hour")).first()[0]
    final = sorted(tuple(r) for r in replay.where(F.col("hour") == last).drop("hour").collect())
    assert final == sorted(tuple(r) for r in traffic.all_reports(spark, where).collect())
    status = replay.where("report = 'ResCodesAll'").groupBy("hour").agg(F.sum("cnt").alias("t")).orderBy("hour").collect()
    assert all(a.t <= b.t for a, b in zip(status, status[1:]))


def test_written_documents_parse_back_to_the_store(spark):
    where = tables_dir("odd")
    docs = store.write_report_table(spark, where)
    merged = sorted(tuple(r) for r in store.merge_reports(spark, where).collect())
    back = docs.select("topic", "key_type", F.inline(map_entries(F.col("key_val")))).select("topic", "key_type", "key", "cnt")
    assert sorted(tuple(r) for r in back.collect()) == merged


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    files=st.dictionaries(
        st.sampled_from(["/a.log", "/b.log", "/c.log.copy"]),
        st.lists(st.integers(0, 5000), min_size=1, max_size=40, unique=True),
        min_size=1,
    ),
    chunk=st.sampled_from([1, 7, 64, 1 << 20]),
)
def test_line_numbers_match_a_brute_force_rank(spark, files, chunk):
    from logtally.operators.lines import number_lines

    rows = [(name, off, f"line {name} {off}") for name, offs in files.items() for off in offs]
    df = spark.createDataFrame(rows, "file_name string, byte_offset bigint, line string")
    got = {(r.file_name, r.byte_offset): r.line_no for r in number_lines(df, chunk_bytes=chunk).collect()}
    want = {}
    for name, offs in files.items():
        for i, off in enumerate(sorted(offs), start=1):
            want[(name, off)] = i
    assert got == want


def test_writing_the_report_table_twice_gives_the_same_documents(spark, tmp_path):
    where = tables_dir("odd")
    out = str(tmp_path / "report_table")
    first = sorted(tuple(r) for r in store.write_report_table(spark, where, out_dir=out).collect())
    second = store.write_report_table(spark, where, out_dir=out)
    assert sorted(tuple(r) for r in second.collect()) == first
    assert second.groupBy("unique_key").count().where("count > 1").count() == 0
    # Racing duplicate documents in the input end as one document each.
    assert len({r[0] for r in first}) == len(first)


def test_exported_text_parses_back_to_the_requests(spark, tmp_path):
    where = tables_dir("odd")
    out = str(tmp_path / "export")
    traffic.export_log_lines(spark, where, out_dir=out)
    text = spark.read.option("lineSep", "\n").text(f"{out}/text").withColumnRenamed("value", "line")
    parsed = parse_lines(text).select(*PARSED_FIELDS, "is_valid")
    assert parsed.where("NOT is_valid").count() == 0
    fields = traffic.valid_requests(spark, where).select(*PARSED_FIELDS)
    assert parsed.drop("is_valid").exceptAll(fields).count() == 0
    assert fields.exceptAll(parsed.drop("is_valid")).count() == 0
