from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from duck_rows import assert_same_rows, duck_for
from quarry.operators.tags import (
    explode_tags,
    rank_within_tag,
    tag_counts,
    tag_pair_group_counts,
    tag_pair_matches,
    top_tag_leaders,
    top_tags,
)
from quarry.plans import artists as A
from quarry.sources.artist_lines import ARTIST_COLUMNS, dump_lines, parse_export_lines, read_export_lines

TAG_SCHEMA = "mdid string, artist_lastfm string, country_mb string, tags_lastfm array<string>, listeners_lastfm int"


def test_explode_trims_spaces_only_and_keeps_nulls(spark):
    df = spark.createDataFrame(
        [("a", "A", "x", ["rock", " Rock", "\tpop ", None, "", " rock "], 5), ("b", "B", "", [], 1), ("c", "C", None, None, 2)],
        TAG_SCHEMA,
    )
    tags = [r["tag"] for r in explode_tags(df, "tags_lastfm").collect()]
    assert tags == ["rock", "Rock", "\tpop", None, "", "rock"]
    counts = {r["tag"]: r["tag_count"] for r in tag_counts(explode_tags(df, "tags_lastfm")).collect()}
    assert counts["rock"] == 2 and counts[None] == 1 and counts[""] == 1


def test_top_tags_ties_go_to_smallest_tag(spark):
    rows = [("x", 3), ("b", 2), ("a", 2), ("c", 1), (None, 9)]
    counts = spark.createDataFrame(rows, "tag string, tag_count bigint")
    got = [(r["rank"], r["tag"]) for r in top_tags(counts, 3).collect()]
    assert got == [(1, "x"), (2, "a"), (3, "b")]


def _brute_rank(rows):
    out = []
    for tag, lst in rows:
        peers = [l for t, l in rows if t == tag]
        if lst is None:
            better = sum(1 for p in peers if p is not None)
        else:
            better = sum(1 for p in peers if p is not None and p > lst)
        out.append((tag, lst, better + 1))
    return Counter(out)


def test_rank_ties_share_rank_with_gaps_and_nulls_last(spark):
    rows = [("t", 10), ("t", 10), ("t", 7), ("t", None), ("t", None), ("u", 1), (None, 3), (None, 3)]
    df = spark.createDataFrame(rows, "tag string, listeners_lastfm int")
    got = Counter((r["tag"], r["listeners_lastfm"], r["rank"]) for r in rank_within_tag(df, "listeners_lastfm").collect())
    assert got == _brute_rank(rows)


@pytest.mark.parametrize("bin_width", [1, 3, 1024])
def test_binned_ranks_equal_brute_force(spark, bin_width):
    import random

    from quarry.operators.tags import value_ranks

    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, -4, 0, 1, 2, 3, 5, 8, 13, 21])) for _ in range(300)]
    df = spark.createDataFrame(rows, "tag string, listeners_lastfm int")
    ranks = {(r["tag"], r["listeners_lastfm"]): r["rank"]
             for r in value_ranks(df, "tag", "listeners_lastfm", bin_width=bin_width).collect()}
    expected = _brute_rank(rows)
    assert Counter({(t, l, ranks[(t, l)]): c for (t, l, _), c in expected.items()}) == expected


def test_tied_leaders_crowd_out_other_tags(spark):
    # tag "a" is commonest with 12 rows tied at the top; tag "b" has one leader with fewer listeners
    rows = [("a", f"n{i}", 50) for i in range(12)] + [("b", "m", 40), ("b", "k", 10)]
    df = spark.createDataFrame(rows, "tag string, artist_lastfm string, listeners_lastfm int")
    got = top_tag_leaders(df, "listeners_lastfm", "artist_lastfm", k=10, limit=10).collect()
    assert len(got) == 10
    assert {r["tag"] for r in got} == {"a"}
    assert all(r["rank"] == 1 for r in got)
    assert [r["artist_lastfm"] for r in got] == sorted(f"n{i}" for i in range(12))[:10]


def test_pair_counts_multiply_repeats(spark):
    rows = [
        ("1", "x", "UK", ["composer", " Classical", "Classical"], 1),
        ("1", "x", "", ["piano"], 1),  # same id, other country: matched too
        ("2", "y", None, [" composer ", "Classical"], 1),
        ("2", "y", None, [" composer ", "Classical"], 1),  # an exact repeat
        ("3", "z", "FR", ["Composer", "Classical"], 1),  # wrong case: no match
        ("4", "w", "DE", ["composer"], 1),  # no Classical
    ]
    df = spark.createDataFrame(rows, TAG_SCHEMA)
    got = {r["country_mb"]: r["country_count"] for r in tag_pair_group_counts(
        df, "mdid", "tags_lastfm", "composer", "Classical", "country_mb").collect()}
    # id 1: 2 occurrences x 2 rows (UK, ''); id 2: 2 occurrences x 2 rows (NULL)
    assert got == {"UK": 2, "": 2, None: 4}
    matches = tag_pair_matches(df, "mdid", "tags_lastfm", "composer", "Classical", ["mdid", "country_mb"])
    assert matches.count() == sum(got.values())


@pytest.mark.parametrize("name,sql", [
    ("artist_tag_rows", A.ARTIST_TAG_ROWS_SQL),
    ("tag_occurrence_counts", A.TAG_OCCURRENCE_COUNTS_SQL),
    ("top_ten_tags", A.TOP_TEN_TAGS_SQL),
    ("most_common_tag", A.MOST_COMMON_TAG_SQL),
    ("top_tag_listener_leaders", A.TOP_TAG_LISTENER_LEADERS_SQL),
    ("tag_listener_rank", A.TAG_LISTENER_RANK_SQL),
    ("rows_in_top_ten_tags", A.ROWS_IN_TOP_TAGS_SQL),
    ("artists_with_tag", A.ARTISTS_WITH_TAG_SQL),
    ("tag_pair_matches", A.TAG_PAIR_MATCHES_SQL),
    ("composer_classical_by_country", A.COMPOSER_CLASSICAL_BY_COUNTRY_SQL),
    ("tag_counts_by_country", A.TAG_COUNTS_BY_COUNTRY_SQL),
    ("artist_dump_parse", A.ARTIST_DUMP_PARSE_SQL),
    ("artist_upsert_merge", A.ARTIST_UPSERT_MERGE_SQL),
    ("tag_case_variants", A.TAG_CASE_VARIANTS_SQL),
    ("artist_id_conflicts", A.ARTIST_ID_CONFLICTS_SQL),
])
def test_artist_queries_match_sql(spark, odd_dir, name, sql):
    assert_same_rows(getattr(A, name)(spark, odd_dir), duck_for(odd_dir), sql)


def test_most_scrobbled_and_preview(spark, odd_dir):
    con = duck_for(odd_dir)
    top = A.most_scrobbled_artist(spark, odd_dir).first()
    best = con.execute("SELECT max(scrobbles_lastfm) FROM artists").fetchone()[0]
    first_id = con.execute(f"SELECT min(mdid) FROM artists WHERE scrobbles_lastfm = {best}").fetchone()[0]
    assert (top["scrobbles_lastfm"], top["mdid"]) == (best, first_id)
    preview = A.artist_preview(spark, odd_dir).collect()
    ids = sorted(r[0] for r in con.execute("SELECT mdid FROM artists").fetchall())
    assert len(preview) == min(50, len(ids))
    assert sorted(r["mdid"] for r in preview) == ids[: len(preview)]


# Export lines made up for the test: one per parsing rule.
EDGE_LINES = [
    ("1,x,p; q,5,FALSE", "x", ["p", " q"], 5, False),
    ("2,,,,", "", [], None, None),
    ("3,\\N,\\N,zz,yes", None, None, None, None),
    ('4,"u,v",7,true', '"u', ['v"'], 7, True),
    ("5", None, None, None, None),
    ("6,x,p;;q;,3000000000,1,extra", "x", ["p", "", "q", ""], None, None),
    ("7,x,p;\\N,12.7,True", "x", ["p", None], 12, True),
]


def test_delimited_parse_edge_cases(spark):
    """Fields k, s, a, n, b of each edge line, parsed with the export-line rules."""
    from quarry.sources.artist_lines import _array, _bool, _field, _int

    df = spark.createDataFrame([(l[0],) for l in EDGE_LINES], "line string")
    f = F.split("line", ",", -1)
    got = df.select(_field(f, 1).alias("s"), _array(_field(f, 2)).alias("a"), _int(_field(f, 3)).alias("n"),
                    _bool(_field(f, 4)).alias("b")).collect()
    for row, (_, s, a, n, b) in zip(got, EDGE_LINES):
        assert (row["s"], row["a"], row["n"], row["b"]) == (s, a, n, b)


def test_export_files_skip_one_header_per_file_and_keep_odd_lines(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "one.txt").write_bytes(b"header\r\nid1,a,b,c,,x;y,z,1,2,true\r\n\nid2\n")
    (folder / "two.txt").write_bytes(b"header2\nid3,,,,,,,,,\n")
    lines = read_export_lines(spark, str(folder))
    parsed = parse_export_lines(lines).collect()
    assert sorted(r["mdid"] for r in parsed) == ["", "id1", "id2", "id3"]
    id1 = [r for r in parsed if r["mdid"] == "id1"][0]
    assert id1["ambigous_artist"] is None  # 'true\r' is not a boolean: the carriage return stays
    assert id1["tags_mb"] == ["x", "y"]


def test_load_appends_without_dedup(spark, small_dir, tmp_path):
    db = "quarry_test_load"
    spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path}/wh'")
    dump = dump_lines(spark.read.parquet(f"{small_dir}/artist_dump.parquet"))
    first = A.load_export_files(spark, dump, db, "artists").count()
    second = A.load_export_files(spark, dump, db, "artists").count()
    headers = dump.where("is_header").count()
    assert first == dump.count() - headers
    assert second == 2 * first
    assert A.load_export_files(spark, dump.limit(0), db, "artists").columns == ARTIST_COLUMNS
    spark.sql(f"DROP DATABASE {db} CASCADE")


def test_leaders_come_back_in_rank_order(spark, odd_dir):
    got = [tuple(r) for r in A.top_tag_listener_leaders(spark, odd_dir).collect()]
    expected = [tuple(r) for r in duck_for(odd_dir).execute(A.TOP_TAG_LISTENER_LEADERS_SQL).fetchall()]
    assert got == expected


def test_approx_top_tags_are_close_to_exact_counts(spark, small_dir):
    exact = dict(A.tag_occurrence_counts(spark, small_dir).select("tag", "tag_count").collect())
    found = dict(A.approx_top_tags(spark, small_dir).collect())
    rows = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[9]
    assert len(found) == 10
    assert all(abs(n - exact[tag]) <= 0.01 * rows and exact[tag] >= tenth - 0.01 * rows for tag, n in found.items())


@pytest.mark.parametrize("query, sql", [(A.tag_rows_equal, A.TAG_ROWS_EQUAL_SQL), (A.composer_classical_occurrences, A.COMPOSER_CLASSICAL_OCCURRENCES_SQL)])
def test_tag_filters_equal_sql(spark, small_dir, odd_dir, query, sql):
    for tables in (small_dir, odd_dir):
        assert query(spark, tables).count() > 0
        assert_same_rows(query(spark, tables), duck_for(tables), sql)
