"""Tag analytics over the artist table, and loading artist export files.

Queries 1 to 4 of the warehouse workload:

1. the whole artist row with the most plays;
2. the commonest listener tag;
3. within the ten commonest tags, the ten best-ranked artists by listeners;
4. per country, matches of artists tagged ``composer`` against their
   ``Classical`` occurrences.

plus the building blocks they share (tag rows, counts, ranks, pair matches)
and the export-file loader and upsert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.catalogue import clean_catalogue
from quarry.operators.tags import (
    explode_tags,
    ids_with_tag,
    rank_within_tag,
    rows_in_top_tags,
    tag_counts,
    tag_pair_group_counts,
    tag_pair_matches as pair_matches,
    top_tag_leaders,
    top_tags,
)
from quarry.operators.tag_pairs import signature_tags, top_pairs
from quarry.operators.upsert import newest_per_key
from quarry.session import fresh_path, materialize, results_root
from quarry.sources.artist_lines import ARTIST_COLUMNS, dump_lines, parse_export_lines
from quarry.sources.results import read_result, result_lines, save_result
from quarry.sources.tables import read_table

TAGS = "tags_lastfm"
TOP_K = 10
PAIR_FIRST, PAIR_SECOND = "composer", "Classical"
PREVIEW_ROWS = 50


def artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "artists")


def artist_tag_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listener-tag occurrence, trimmed of spaces, duplicates and case kept."""
    return explode_tags(artists(spark, tables_dir), TAGS, keep=["mdid", "artist_lastfm", "listeners_lastfm"])


def tag_occurrence_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_counts(explode_tags(artists(spark, tables_dir), TAGS))


def top_ten_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_tags(tag_occurrence_counts(spark, tables_dir), TOP_K)


def approx_top_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the ten commonest tags with their counts, from one pass with a sketch of fixed size."""
    top = explode_tags(artists(spark, tables_dir), TAGS).where(F.col("tag").isNotNull()).agg(F.expr("approx_top_k(tag, 10)").alias("top"))
    return top.select(F.explode("top").alias("t")).select(F.col("t.item").alias("tag"), F.col("t.count").alias("approx_count"))


def most_common_tag_result(df: DataFrame) -> DataFrame:
    return top_tags(tag_counts(explode_tags(df, TAGS)), 1).select("tag", "tag_count")


def most_common_tag(spark: SparkSession, tables_dir: str, results_dir: str | None = None) -> DataFrame:
    """Query 2, saved as a result in place of the earlier one."""
    return save_answer(artists(spark, tables_dir), "most_common_tag", results_dir)


def most_scrobbled_result(df: DataFrame) -> DataFrame:
    """The whole row with the most plays; NULL plays rank last, ties to the smallest id."""
    return df.select(*ARTIST_COLUMNS).orderBy(
        F.desc_nulls_last("scrobbles_lastfm"), F.asc("mdid")
    ).limit(1)


def most_scrobbled_artist(spark: SparkSession, tables_dir: str, results_dir: str | None = None) -> DataFrame:
    """Query 1, saved as a result in place of the earlier one."""
    return save_answer(artists(spark, tables_dir), "most_scrobbled_artist", results_dir)


def top_tag_leaders_result(df: DataFrame) -> DataFrame:
    rows = explode_tags(df, TAGS, keep=["artist_lastfm", "listeners_lastfm"])
    return top_tag_leaders(rows, "listeners_lastfm", "artist_lastfm", TOP_K, TOP_K).select(
        "tag", "artist_lastfm", "listeners_lastfm", "rank"
    )


def leader_order() -> list:
    """Order of the leaders: rank, listeners descending (NULL last), tag, name (NULL first)."""
    return [F.asc("rank"), F.desc_nulls_last("listeners_lastfm"), F.asc("tag"), F.asc_nulls_first("artist_lastfm")]


def top_tag_listener_leaders(spark: SparkSession, tables_dir: str, results_dir: str | None = None) -> DataFrame:
    """Query 3, saved as a result in rank order (at most ten rows) in place of the earlier one."""
    return save_answer(artists(spark, tables_dir), "top_tag_listener_leaders", results_dir)


def country_order() -> list:
    return [F.desc("country_count"), F.asc_nulls_first("country_mb")]


def composer_classical_result(df: DataFrame) -> DataFrame:
    counts = tag_pair_group_counts(df, "mdid", TAGS, PAIR_FIRST, PAIR_SECOND, "country_mb")
    return counts.orderBy(*country_order())


def composer_classical_by_country(spark: SparkSession, tables_dir: str, results_dir: str | None = None) -> DataFrame:
    """Query 4, saved as a result, largest group first, in place of the earlier one."""
    return save_answer(artists(spark, tables_dir), "composer_classical_by_country", results_dir)


#: The four queries: how each is answered, its rows' order, and the columns that name and measure a row.
ANSWERS = {
    "most_scrobbled_artist": (most_scrobbled_result, lambda: [], ("mdid", "scrobbles_lastfm")),
    "most_common_tag": (most_common_tag_result, lambda: [], ("tag", "tag_count")),
    "top_tag_listener_leaders": (top_tag_leaders_result, leader_order, ("artist_lastfm", "listeners_lastfm")),
    "composer_classical_by_country": (composer_classical_result, country_order, ("country_mb", "country_count")),
}


def save_answer(df: DataFrame, query: str, results_dir: str | None = None) -> DataFrame:
    """Answer one of the :data:`ANSWERS` over artist rows and save it under its name."""
    answer, order, _ = ANSWERS[query]
    return save_result(answer(df), results_dir or results_root(df.sparkSession), query, order())


def refresh_answers(spark: SparkSession, lines: DataFrame, database: str, table: str, results_dir: str) -> DataFrame:
    """Answer the four queries, load new export lines into the artist table, and answer them again.

    The second answers take the places of the first under ``results_dir``. Returns what is saved there in
    the end: ``result`` (the query), ``item`` and ``value`` for each row of each result.
    """
    for query in ANSWERS:
        save_answer(spark.table(f"`{database}`.`{table}`"), query, results_dir)
    loaded = load_export_files(spark, lines, database, table)
    out = None
    for query, (_, _, (item, value)) in ANSWERS.items():
        save_answer(loaded, query, results_dir)
        rows = read_result(spark, results_dir, query).select(F.lit(query).alias("result"), F.col(item).alias("item"), F.col(value).cast("long").alias("value"))
        out = rows if out is None else out.unionByName(rows)
    return out


def tag_cooccurrence_top_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten pairs of different listener tags that most artist rows hold together."""
    return top_pairs(artists(spark, tables_dir), TAGS, TOP_K)


def country_signature_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, the ten listener tags that occur there most beyond what their overall popularity explains."""
    return signature_tags(explode_tags(artists(spark, tables_dir), TAGS, keep=["country_mb"]), "country_mb", TOP_K)


def tag_listener_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = explode_tags(artists(spark, tables_dir), TAGS, keep=["mdid", "artist_lastfm", "listeners_lastfm"])
    return rank_within_tag(rows, "listeners_lastfm").select(
        "tag", "mdid", "artist_lastfm", "listeners_lastfm", "rank"
    )


def rows_in_top_ten_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = artist_tag_rows(spark, tables_dir)
    return rows_in_top_tags(rows, top_ten_tags(spark, tables_dir))


def artists_with_tag(spark: SparkSession, tables_dir: str, tag: str = PAIR_FIRST) -> DataFrame:
    return ids_with_tag(artists(spark, tables_dir), "mdid", TAGS, tag)


def tag_rows_equal(spark: SparkSession, tables_dir: str, tag: str = PAIR_FIRST) -> DataFrame:
    """Tag occurrences equal to ``tag`` (exact, case-sensitive, after trimming spaces)."""
    return artist_tag_rows(spark, tables_dir).where(F.col("tag") == tag)


def composer_classical_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ``Classical`` occurrence on an artist that also carries ``composer`` somewhere."""
    df = artists(spark, tables_dir)
    occ = explode_tags(df, TAGS, keep=["mdid"]).where(F.col("tag") == PAIR_SECOND)
    return occ.join(ids_with_tag(df, "mdid", TAGS, PAIR_FIRST), on="mdid", how="left_semi")


def composer_classical_result_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query 4 as the tab-separated lines in which its result is saved."""
    composer_classical_by_country(spark, tables_dir)
    return result_lines(spark, results_root(spark), "composer_classical_by_country")


def tag_pair_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pair_matches(
        artists(spark, tables_dir), "mdid", TAGS, PAIR_FIRST, PAIR_SECOND,
        ["mdid", "artist_lastfm", "tags_lastfm", "country_mb"],
    )


def artist_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first rows in id order, for inspection (a bounded top-k, not a full sort)."""
    return artists(spark, tables_dir).select(*ARTIST_COLUMNS).orderBy("mdid").limit(PREVIEW_ROWS)


def tag_counts_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = explode_tags(artists(spark, tables_dir), TAGS, keep=["country_mb"])
    return rows.groupBy("country_mb", "tag").agg(F.count(F.lit(1)).alias("tag_count"))


def tag_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags that differ only by letter case, with the occurrences of each spelling.

    Tag queries compare tags exactly, so ``rock`` and ``Rock`` are counted
    apart; this lists every spelling of a lower-cased tag that has more than
    one spelling.
    """
    counts = tag_occurrence_counts(spark, tables_dir).where(F.col("tag").isNotNull())
    keyed = counts.withColumn("tag_key", F.lower("tag"))
    spellings = keyed.groupBy("tag_key").agg(F.count(F.lit(1)).alias("spellings")).where(F.col("spellings") > 1)
    return keyed.join(spellings, on="tag_key", how="inner").select("tag_key", "tag", "tag_count", "spellings")


def artist_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist ids carried by rows that are not exact copies of each other, with row and version counts.

    Exact copies (a file loaded twice) are harmless for the tag queries; ids
    with differing rows need an upsert rule.
    """
    df = artists(spark, tables_dir).select(*ARTIST_COLUMNS)
    versions = df.groupBy(*ARTIST_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy("mdid")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("_copies").alias("rows"))
        .where(F.col("versions") > 1)
    )


def artist_catalogue_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one clean record per artist, and apart from it the rows of artists whose rows conflict."""
    records, conflicts = clean_catalogue(artists(spark, tables_dir).select(*ARTIST_COLUMNS))
    out = fresh_path(spark, "artist-catalogue")
    materialize(conflicts, f"{out}/conflicts")
    return materialize(records, f"{out}/artists")


# ---------------------------------------------------------------- export lines

def artist_dump_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed artist columns of every export line but each file's header."""
    lines = dump_lines(read_table(spark, tables_dir, "artist_dump"))
    return parse_export_lines(lines, keep=("line_id",))


def merge_export_rows(base: DataFrame, parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert parsed export rows into the artist rows by id; the newest line (largest ``line_id``) wins.

    Returns ``(merged, rejects)``: parsed rows with a NULL or empty id cannot be
    merged and are returned separately.  Base rows of ids with a winning line are
    replaced; all other base rows stay, repeats included.
    """
    has_id = F.col("mdid").isNotNull() & (F.col("mdid") != "")
    rejects = parsed.where(~has_id)
    winners = newest_per_key(parsed.where(has_id), "mdid", "line_id", ARTIST_COLUMNS)
    kept = base.select(*ARTIST_COLUMNS).join(winners.select("mdid"), on="mdid", how="left_anti")
    return kept.unionByName(winners.select(*ARTIST_COLUMNS)), rejects


def artist_upsert_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the export lines into the artist table; rejects go to their own table."""
    parsed = artist_dump_parse(spark, tables_dir)
    merged, rejects = merge_export_rows(artists(spark, tables_dir), parsed)
    out = fresh_path(spark, "artist-upsert")
    rejects.write.parquet(out + "/rejects")
    return materialize(merged, out + "/artists")


def load_export_files(spark: SparkSession, lines: DataFrame, database: str, table: str,
                      location: str | None = None) -> DataFrame:
    """Create the database and table if absent, then append the parsed export lines.

    ``lines`` holds ``(line, is_header)``; see :func:`quarry.sources.artist_lines.read_export_lines`.
    Nothing is deduplicated: loading the same files twice appends their rows twice.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{table}`"
    parsed = parse_export_lines(lines)
    if not spark.catalog.tableExists(f"{database}.{table}"):
        writer = parsed.limit(0).write.format("parquet")
        if location:
            writer = writer.option("path", location)
        writer.saveAsTable(name)
    parsed.write.insertInto(name)
    return spark.table(name)


# ---------------------------------------------------------------- equivalent SQL

_TAG_ROWS = """
(SELECT mdid, artist_lastfm, listeners_lastfm, country_mb, trim(x, ' ') AS tag
 FROM (SELECT mdid, artist_lastfm, listeners_lastfm, country_mb, unnest(tags_lastfm) AS x FROM artists))
"""

ARTIST_TAG_ROWS_SQL = f"SELECT mdid, artist_lastfm, listeners_lastfm, tag FROM {_TAG_ROWS}"

TAG_OCCURRENCE_COUNTS_SQL = f"SELECT tag, count(*) AS tag_count FROM {_TAG_ROWS} GROUP BY tag"

TOP_TEN_TAGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY tag_count DESC, tag) AS INTEGER) AS rank, tag, tag_count
FROM (SELECT tag, count(*) AS tag_count FROM {_TAG_ROWS} WHERE tag IS NOT NULL
      GROUP BY tag ORDER BY tag_count DESC, tag LIMIT 10)
"""

MOST_COMMON_TAG_SQL = f"""
SELECT tag, count(*) AS tag_count FROM {_TAG_ROWS} WHERE tag IS NOT NULL
GROUP BY tag ORDER BY tag_count DESC, tag LIMIT 1
"""

MOST_SCROBBLED_ARTIST_SQL = """
SELECT * FROM artists ORDER BY scrobbles_lastfm DESC NULLS LAST, mdid LIMIT 1
"""

TOP_TAG_LISTENER_LEADERS_SQL = f"""
WITH t AS {_TAG_ROWS},
top AS (SELECT tag FROM t WHERE tag IS NOT NULL GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 10),
r AS (SELECT tag, artist_lastfm, listeners_lastfm,
             rank() OVER (PARTITION BY tag ORDER BY listeners_lastfm DESC NULLS LAST) AS rank
      FROM t WHERE tag IN (SELECT tag FROM top))
SELECT tag, artist_lastfm, listeners_lastfm, CAST(rank AS BIGINT) AS rank FROM r
ORDER BY rank, listeners_lastfm DESC NULLS LAST, tag, artist_lastfm NULLS FIRST LIMIT 10
"""

TAG_LISTENER_RANK_SQL = f"""
SELECT tag, mdid, artist_lastfm, listeners_lastfm,
       CAST(rank() OVER (PARTITION BY tag ORDER BY listeners_lastfm DESC NULLS LAST) AS BIGINT) AS rank
FROM {_TAG_ROWS}
"""

ROWS_IN_TOP_TAGS_SQL = f"""
WITH t AS {_TAG_ROWS},
top AS (SELECT tag FROM t WHERE tag IS NOT NULL GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 10)
SELECT mdid, artist_lastfm, listeners_lastfm, tag FROM t WHERE tag IN (SELECT tag FROM top)
"""

ARTISTS_WITH_TAG_SQL = f"SELECT DISTINCT mdid FROM {_TAG_ROWS} WHERE tag = 'composer'"

TAG_ROWS_EQUAL_SQL = f"SELECT mdid, artist_lastfm, listeners_lastfm, tag FROM {_TAG_ROWS} WHERE tag = 'composer'"

COMPOSER_CLASSICAL_OCCURRENCES_SQL = f"""
WITH t AS {_TAG_ROWS}
SELECT mdid, tag FROM t WHERE tag = 'Classical' AND mdid IN (SELECT mdid FROM t WHERE tag = 'composer')
"""

TAG_PAIR_MATCHES_SQL = f"""
WITH t AS {_TAG_ROWS},
a AS (SELECT DISTINCT mdid FROM t WHERE tag = 'composer'),
b AS (SELECT mdid FROM t WHERE tag = 'Classical' AND mdid IN (SELECT mdid FROM a))
SELECT x.mdid, x.artist_lastfm, x.tags_lastfm, x.country_mb FROM b JOIN artists x ON b.mdid = x.mdid
"""

COMPOSER_CLASSICAL_BY_COUNTRY_SQL = f"""
WITH t AS {_TAG_ROWS},
a AS (SELECT DISTINCT mdid FROM t WHERE tag = 'composer'),
b AS (SELECT mdid FROM t WHERE tag = 'Classical' AND mdid IN (SELECT mdid FROM a))
SELECT x.country_mb, CAST(count(*) AS BIGINT) AS country_count
FROM b JOIN artists x ON b.mdid = x.mdid
GROUP BY x.country_mb ORDER BY country_count DESC
"""

ARTIST_PREVIEW_SQL = "SELECT * FROM artists ORDER BY mdid LIMIT 50"

TAG_COUNTS_BY_COUNTRY_SQL = f"SELECT country_mb, tag, count(*) AS tag_count FROM {_TAG_ROWS} GROUP BY country_mb, tag"

TAG_CASE_VARIANTS_SQL = f"""
WITH c AS (SELECT tag, count(*) AS tag_count FROM {_TAG_ROWS} WHERE tag IS NOT NULL GROUP BY tag),
k AS (SELECT lower(tag) AS tag_key, tag, tag_count FROM c),
s AS (SELECT tag_key, count(*) AS spellings FROM k GROUP BY tag_key HAVING count(*) > 1)
SELECT k.tag_key, k.tag, k.tag_count, s.spellings FROM k JOIN s USING (tag_key)
"""

ARTIST_ID_CONFLICTS_SQL = """
WITH v AS (SELECT *, count(*) AS copies FROM artists GROUP BY ALL)
SELECT mdid, count(*) AS versions, sum(copies) AS rows FROM v GROUP BY mdid HAVING count(*) > 1
"""

_FIELD = "CASE WHEN f[{i}] = '\\N' THEN NULL ELSE f[{i}] END"


def _sql_field(i: int) -> str:
    return _FIELD.format(i=i)


def _sql_array(i: int) -> str:
    v = _sql_field(i)
    return (f"CASE WHEN {v} = '' THEN CAST([] AS VARCHAR[]) ELSE "
            f"list_transform(string_split({v}, ';'), lambda x: CASE WHEN x = '\\N' THEN NULL ELSE x END) END")


def _sql_int(i: int) -> str:
    v = _sql_field(i)
    return (f"CASE WHEN regexp_full_match({v}, '-?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(regexp_extract({v}, '^(-?[0-9]+)', 1) AS INTEGER) END")


def _sql_bool(i: int) -> str:
    v = _sql_field(i)
    return f"CASE lower({v}) WHEN 'true' THEN true WHEN 'false' THEN false END"


ARTIST_DUMP_PARSE_SQL = f"""
SELECT line_id,
       {_sql_field(1)} AS mdid, {_sql_field(2)} AS artist_mb, {_sql_field(3)} AS artist_lastfm,
       {_sql_field(4)} AS country_mb, {_sql_array(5)} AS country_lastfm, {_sql_array(6)} AS tags_mb,
       {_sql_array(7)} AS tags_lastfm, {_sql_int(8)} AS listeners_lastfm, {_sql_int(9)} AS scrobbles_lastfm,
       {_sql_bool(10)} AS ambigous_artist
FROM (SELECT line_id, string_split(line, ',') AS f FROM artist_dump WHERE line_no <> 1)
"""

ARTIST_UPSERT_MERGE_SQL = f"""
WITH p AS ({ARTIST_DUMP_PARSE_SQL}),
w AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY mdid ORDER BY line_id DESC) AS rn
                                 FROM p WHERE mdid IS NOT NULL AND mdid <> '') WHERE rn = 1)
SELECT * FROM artists WHERE mdid NOT IN (SELECT mdid FROM w)
UNION ALL
SELECT * EXCLUDE (line_id) FROM w
"""

TAG_COOCCURRENCE_TOP_PAIRS_SQL = """
WITH r AS (SELECT list_distinct(list_transform(tags_lastfm, lambda x: trim(x, ' '))) AS tags FROM artists),
a AS (SELECT tags, unnest(tags) AS tag_a FROM r),
p AS (SELECT tag_a, unnest(list_filter(tags, lambda x: x > tag_a)) AS tag_b FROM a)
SELECT tag_a, tag_b, count(*) AS pair_count FROM p GROUP BY ALL ORDER BY pair_count DESC, tag_a, tag_b LIMIT 10
"""

COUNTRY_SIGNATURE_TAGS_SQL = f"""
WITH c AS (SELECT country_mb, tag, count(*) AS tag_count FROM {_TAG_ROWS} WHERE tag IS NOT NULL GROUP BY ALL),
s AS (SELECT *, sum(tag_count) OVER (PARTITION BY country_mb) AS of_group,
             sum(tag_count) OVER (PARTITION BY tag) AS of_tag, sum(tag_count) OVER () AS everything FROM c),
e AS (SELECT *, tag_count * everything - of_group * of_tag AS excess FROM s),
r AS (SELECT *, row_number() OVER (PARTITION BY country_mb ORDER BY excess DESC, tag) AS position FROM e WHERE excess > 0)
SELECT country_mb, CAST(position AS INTEGER) AS position, tag, tag_count, of_group * of_tag / everything AS expected
FROM r WHERE position <= 10
"""
