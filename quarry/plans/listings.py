"""Listing price statistics.

Listing exports are CSV files; field 9 is the nightly price.  A price is valid
when it is one or more ASCII digits; everything else (header records, NULL,
``''``, signs, decimals, padding, currency marks, thousands separators,
non-ASCII digits) is rejected and can be quarantined for inspection.

The statistics are count, mean and population variance, either directly or
as per-file summaries merged without revisiting rows.  All aggregates are
partial-then-final, so the skewed host and district keys are reduced inside
each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.draws import seeded_unit
from quarry.operators.drift import distribution_gaps
from quarry.operators.moments import (
    count_mean,
    count_mean_variance,
    merge_means,
    merge_moments,
    partial_moments,
    price_rejects,
    valid_prices,
    with_price_value,
)
from quarry.operators.price_map import area_medians, hundredths
from quarry.operators.price_model import fit_ridge, with_category_names
from quarry.session import fresh_path, materialize, results_root
from quarry.sources.csv import read_quoted_csv, string_schema
from quarry.sources.results import save_result
from quarry.sources.tables import read_table

#: Fields of a listing export record, in file order (zero-based field 9 is the price).
LISTING_FIELDS = [
    "id", "name", "host_id", "host_name", "neighbourhood_group", "neighbourhood",
    "latitude", "longitude", "room_type", "price", "minimum_nights", "number_of_reviews",
    "last_review", "reviews_per_month", "calculated_host_listings_count", "availability_365",
]
PRICE_FIELD = 9
QUANTILE_PROBS = (0.5, 0.9, 0.99)
#: percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 20000


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings")


# ---------------------------------------------------------------- table queries

def valid_listing_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a plain integer price, and its value as a double."""
    df = listings(spark, tables_dir).select("src_file", "id", "price")
    return valid_prices(df)


def listing_price_reject_rows(df: DataFrame) -> DataFrame:
    return price_rejects(df.select("src_file", "id", "price"))


def listing_price_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose price is not a plain integer, written to a quarantine table and returned from it."""
    rejects = listing_price_reject_rows(listings(spark, tables_dir))
    return materialize(rejects, fresh_path(spark, "price-quarantine"))


def price_count_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_mean(valid_prices(listings(spark, tables_dir).select("price")), "price_value")


def price_count_mean_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_mean_variance(valid_prices(listings(spark, tables_dir).select("price")), "price_value")


def file_summaries(df: DataFrame, file_col: str = "src_file") -> DataFrame:
    """One ``(n, mean, variance)`` summary per file, files without a valid price included."""
    valued = with_price_value(df.select(file_col, "price"))
    return partial_moments(valued, "price_value", file_col)


def price_moments_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_summaries(listings(spark, tables_dir))


def merged_price_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file summaries, stored once, merged into global moments without revisiting rows."""
    summaries = materialize(price_moments_by_file(spark, tables_dir), fresh_path(spark, "price-summaries"))
    return merge_moments(summaries)


def merged_price_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file ``(n, mean)`` summaries merged into the global count and mean."""
    return merge_means(count_mean_by(listings(spark, tables_dir), "src_file"))


#: Span of valid review dates, inclusive.
REVIEW_SPAN = ("2015-01-01", "2024-12-31")
DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def review_month(col: str = "last_review") -> F.Column:
    """``YYYY-MM`` of a well-formed review date in the span; else ``missing``, ``invalid`` or ``out_of_span``."""
    text = F.col(col)
    day = F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
    lo, hi = (F.lit(d).cast("date") for d in REVIEW_SPAN)
    return (
        F.when(text.isNull(), F.lit("missing"))
        .when(day.isNull(), F.lit("invalid"))
        .when((day < lo) | (day > hi), F.lit("out_of_span"))
        .otherwise(F.date_format(day, "yyyy-MM"))
    )


def price_moments_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moments of valid prices per last-review month; unusable dates are grouped by why."""
    df = valid_prices(listings(spark, tables_dir).select("last_review", "price"))
    return partial_moments(df.withColumn("review_month", review_month()), "price_value", "review_month")


def price_moments_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = valid_prices(listings(spark, tables_dir).select("neighbourhood_group", "room_type", "price"))
    return partial_moments(df, "price_value", ["neighbourhood_group", "room_type"])


def price_moments_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moments per host.  One host owns a large share of rows; map-side partial
    aggregation collapses it to one state per task, so no salting is needed."""
    df = valid_prices(listings(spark, tables_dir).select("host_id", "price"))
    return partial_moments(df, "price_value", "host_id")


def listing_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: records, distinct records, exact repeats, and ids carried by differing records.

    Every price statistic counts repeated records each time; this shows how
    much of a file is repeats and how many ids were reused with other values.
    """
    df = listings(spark, tables_dir).select(*LISTING_FIELDS, "src_file")
    versions = df.groupBy("src_file", *LISTING_FIELDS).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("src_file", "id").agg(
        F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows")
    )
    return per_id.groupBy("src_file").agg(
        F.sum("_rows").alias("records"),
        F.sum("_versions").alias("distinct_records"),
        (F.sum("_rows") - F.sum("_versions")).alias("repeated_records"),
        F.count(F.when(F.col("_versions") > 1, True)).alias("reused_ids"),
    )


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of valid prices in one pass (GK sketches merged across tasks)."""
    df = valid_prices(listings(spark, tables_dir).select("price"))
    probs = list(QUANTILE_PROBS)
    q = df.agg(F.percentile_approx("price_value", probs, QUANTILE_ACCURACY).alias("q"))
    # one row per probability even when there is no valid price (then the value is NULL)
    exploded = q.select(F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("i", "p"), "q")
    return exploded.select("p", F.get(F.col("q"), F.col("i")).cast("double").alias("value"))


#: Reasons a price is rejected, tested in this order; the first match names the row's reason.
REJECT_REASONS = [
    ("missing", None),
    ("blank", r"\A\z"),
    ("header", r"\Aprice\z"),
    ("signed", r"\A[-+][0-9]+([.][0-9]+)?\z"),
    ("decimal", r"\A[0-9]+[.][0-9]+\z"),
    ("padded", r"\A[ \t]+[0-9]+[ \t]*\z|\A[0-9]+[ \t]+\z"),
    ("currency", r"\A[$€£][0-9]"),
    ("separator", r"\A[0-9]{1,3}(,[0-9]{3})+\z"),
    ("non_ascii_digit", r"\A[\p{Nd}]+\z"),
]


def reject_reason(price: str = "price") -> F.Column:
    """Name of the first rule a rejected price breaks, ``other`` when none applies."""
    c = F.col(price)
    expr = F.when(c.isNull(), F.lit("missing"))
    for name, pattern in REJECT_REASONS[1:]:
        expr = expr.when(c.rlike(pattern), F.lit(name))
    return expr.otherwise(F.lit("other"))


def listing_reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected price rows per export file and reason, to see why rows are quarantined."""
    rejects = listing_price_reject_rows(listings(spark, tables_dir))
    return rejects.groupBy("src_file", reject_reason().alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- outliers

#: Standard deviations above its group's mean from which a price is an outlier.
OUTLIER_SCORE = 3.0
#: A group's statistics stand in so many places, so that its rows can be joined in as many tasks.
GROUP_COPIES = 32


def price_outliers(df: DataFrame, by: list[str], least: float = OUTLIER_SCORE) -> DataFrame:
    """Rows whose valid price lies more than ``least`` population deviations above the mean of their group.

    Groups are the distinct values of ``by``, NULLs included; a row counts in its own group's statistics.
    """
    prices = valid_prices(df)
    stats = partial_moments(prices, "price_value", by).where(F.col("variance") > 0)
    names = [F.col(c).alias(f"_{c}") for c in by]
    stats = stats.select(*names, "mean", "variance", F.explode(F.sequence(F.lit(0), F.lit(GROUP_COPIES - 1))).alias("_copy"))
    same = F.pmod(F.xxhash64(*df.columns), F.lit(GROUP_COPIES)) == F.col("_copy")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    score = (F.col("price_value") - F.col("mean")) / F.sqrt("variance")
    scored = prices.join(stats, same).withColumn("score", score).where(F.col("score") > least)
    return scored.select(*[F.col("price_value").alias(c) if c == "price" else F.col(c) for c in df.columns], "score")


def listing_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings priced far above others of their district and room type."""
    df = listings(spark, tables_dir).select("src_file", "id", "neighbourhood_group", "room_type", "price")
    return price_outliers(df, ["neighbourhood_group", "room_type"])


def listing_export_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each export file's valid prices are distributed differently from all other files'."""
    prices = with_price_value(listings(spark, tables_dir).select("src_file", "price"))
    return distribution_gaps(prices, "src_file", "price_value").withColumnRenamed("at_value", "at_price")


# ---------------------------------------------------------------- typed table

#: Text that each typed field takes, and its type; all other fields stay text.
_DIGITS, _DECIMAL = r"\A[0-9]+\z", r"\A-?[0-9]+([.][0-9]+)?\z"
TYPED_FIELDS = {
    "latitude": (_DECIMAL, "double"),
    "longitude": (_DECIMAL, "double"),
    "price": (_DIGITS, "double"),
    "minimum_nights": (_DIGITS, "int"),
    "number_of_reviews": (_DIGITS, "int"),
    "last_review": (DATE_TEXT, "date"),
    "reviews_per_month": (_DECIMAL, "double"),
    "calculated_host_listings_count": (_DIGITS, "int"),
    "availability_365": (_DIGITS, "int"),
}


def typed_field(name: str) -> F.Column:
    """The field's value in its type, NULL for text that doesn't fit it."""
    pattern, kind = TYPED_FIELDS[name]
    return F.when(F.col(name).rlike(pattern), F.col(name).try_cast(kind))


def typed_listings(df: DataFrame) -> DataFrame:
    """Each different record with typed fields, ``lost_values``, and its text in ``original`` if it lost any.

    Header lines are dropped. Text that doesn't fit a field's type, padded text included, becomes NULL and
    counts as lost unless it was empty.
    """
    columns = [*LISTING_FIELDS, "src_file"]
    records = df.select(*columns).where("id is null or id <> 'id'").distinct()
    typed = {c: typed_field(c) for c in TYPED_FIELDS}
    lost = sum((F.coalesce(((F.col(c) != "") & value.isNull()).cast("int"), F.lit(0)) for c, value in typed.items()), F.lit(0))
    parsed = records.select(*[typed.get(c, F.col(c)).alias(c) for c in columns], lost.alias("lost_values"), F.struct(*columns).alias("_text"))
    return parsed.withColumn("original", F.when(F.col("lost_values") > 0, F.col("_text"))).drop("_text")


def load_typed_listings(df: DataFrame, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the typed table and the quarantine (records that lost a value, as text) under ``out_path``.

    Records are parsed once, into a stored table from which both are written.
    """
    parsed = materialize(typed_listings(df), fresh_path(df.sparkSession, "parsed-listings"))
    lost = parsed.where("lost_values > 0").select("original.*", "lost_values")
    return materialize(parsed.drop("original"), f"{out_path}/listings"), materialize(lost, f"{out_path}/quarantine")


def listing_typed_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw listing records into a typed table without header lines and repeated records."""
    return load_typed_listings(listings(spark, tables_dir), fresh_path(spark, "typed-listings"))[0]


# ---------------------------------------------------------------- map and price model

def price_map(df: DataFrame) -> DataFrame:
    """Median valid price around every occupied cell of a hundredth of a degree, per room type."""
    prices = valid_prices(df.select("latitude", "longitude", "room_type", "price"))
    for name, cell, limit in (("latitude", "cell_lat", 90), ("longitude", "cell_lon", 180)):
        low, high = hundredths(name)
        prices = prices.where(F.col(name).rlike(_DECIMAL) & (low >= -100 * limit) & (high <= 100 * limit)).withColumn(cell, low.cast("int"))
    return area_medians(prices, "cell_lat", "cell_lon", "room_type", "price_value")


def listing_price_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median nightly price around every occupied map cell per room type."""
    return price_map(listings(spark, tables_dir))


MODEL_NUMBERS = ["minimum_nights", "number_of_reviews", "availability_365"]
MODEL_CATEGORIES = ["neighbourhood", "room_type"]
MODEL_PENALTY = 0.05
SPLIT_SEED, TRAIN_FRACTION = 42, 0.8


def predict_prices(df: DataFrame, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Learn ``ln(1 + price)`` on four fifths of the listings and predict the others.

    Writes the predictions and a report (``test_rows``, ``r2``) under ``out_path`` and returns both.
    """
    usable = valid_prices(df.select("src_file", "id", "price", *MODEL_NUMBERS, *MODEL_CATEGORIES))
    usable = usable.select("src_file", "id", F.log1p("price_value").alias("label"), *[typed_field(c).alias(c) for c in MODEL_NUMBERS], *MODEL_CATEGORIES)
    usable = with_category_names(usable.dropna(subset=MODEL_NUMBERS), MODEL_CATEGORIES)
    draw = seeded_unit(SPLIT_SEED, F.col("id"))
    model = fit_ridge(usable.where(draw < TRAIN_FRACTION), MODEL_NUMBERS, MODEL_CATEGORIES, "label", MODEL_PENALTY)
    predicted = model.transform(usable.where(draw >= TRAIN_FRACTION)).select("src_file", "id", "label", "prediction")
    predicted = materialize(predicted, f"{out_path}/predictions")
    r2 = 1 - F.try_divide(F.avg((F.col("label") - F.col("prediction")) ** 2), F.var_pop("label"))
    return predicted, materialize(predicted.agg(F.count("*").alias("test_rows"), r2.alias("r2")), f"{out_path}/report")


def listing_price_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted prices of held-out listings, to see what a listing should cost."""
    return predict_prices(listings(spark, tables_dir), fresh_path(spark, "price-model"))[0]


# ---------------------------------------------------------------- export-file jobs

def read_listing_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read listing export CSV files (quote-aware, multi-line) as string fields.

    Header records are ordinary rows.  ``file_path`` names each record's file;
    Hive-style partition folders under ``path`` add their columns.
    """
    raw = read_quoted_csv(spark, path, string_schema(LISTING_FIELDS))
    return raw.withColumn("file_path", F.col("_metadata.file_path"))


def price_field_records(exports: DataFrame, file_col: str = "file_path") -> DataFrame:
    """Field 0 (id) and field 9 (price) of every record, text exactly as stored."""
    return exports.select(F.col(file_col), F.col(LISTING_FIELDS[0]), F.col(LISTING_FIELDS[PRICE_FIELD]))


def price_mean_job(exports: DataFrame, results_dir: str | None = None, file_col: str = "file_path") -> DataFrame:
    """Valid prices -> one ``(n, mean)`` summary per file -> merged -> saved as ``listing_price_mean``, replacing the earlier result."""
    spark = exports.sparkSession
    per_file = materialize(count_mean_by(exports, file_col), fresh_path(spark, "price-summaries"))
    return save_result(merge_means(per_file), results_dir or results_root(spark), "listing_price_mean")


def count_mean_by(exports: DataFrame, file_col: str) -> DataFrame:
    valued = with_price_value(exports.select(file_col, "price"))
    return valued.groupBy(file_col).agg(
        F.count("price_value").alias("n"), F.avg("price_value").alias("mean")
    )


def price_variance_job(exports: DataFrame, results_dir: str | None = None, file_col: str = "file_path") -> DataFrame:
    """Valid prices -> one ``(n, mean, variance)`` summary per file -> merged -> saved as ``listing_price_variance``.

    The summaries are stored once, so the merge (which needs the grand mean
    first) reads the small summary table twice instead of the exports.
    """
    spark = exports.sparkSession
    per_file = materialize(file_summaries(exports, file_col), fresh_path(spark, "price-summaries"))
    return save_result(merge_moments(per_file), results_dir or results_root(spark), "listing_price_variance")


def upsert_file_summaries(batch: DataFrame, store_path: str, file_col: str = "src_file") -> None:
    """Replace the stored summary of every file in ``batch`` (never add to it).

    Summaries are stored partitioned by file, and only the partitions of the
    batch's files are overwritten (dynamic partition overwrite), so
    re-delivering a file or re-running a batch after a stop is idempotent.
    """
    summaries = file_summaries(batch, file_col)
    (
        summaries.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(file_col)
        .parquet(store_path)
    )


def stored_totals(spark: SparkSession, store_path: str) -> DataFrame:
    """Merge of all stored per-file summaries."""
    return merge_moments(spark.read.parquet(store_path))


# ---------------------------------------------------------------- equivalent SQL

VALID_PRICES_SQL = """
SELECT src_file, id, price, CAST(price AS DOUBLE) AS price_value
FROM listings WHERE regexp_full_match(price, '[0-9]+')
"""

PRICE_REJECTS_SQL = """
SELECT src_file, id, price FROM listings
WHERE price IS NULL OR NOT regexp_full_match(price, '[0-9]+')
"""

PRICE_COUNT_MEAN_SQL = """
SELECT count(*) AS n, avg(CAST(price AS DOUBLE)) AS mean
FROM listings WHERE regexp_full_match(price, '[0-9]+')
"""

PRICE_COUNT_MEAN_VARIANCE_SQL = """
SELECT count(*) AS n, avg(CAST(price AS DOUBLE)) AS mean, var_pop(CAST(price AS DOUBLE)) AS variance
FROM listings WHERE regexp_full_match(price, '[0-9]+')
"""

PRICE_MOMENTS_BY_FILE_SQL = """
SELECT src_file, count(v) AS n, avg(v) AS mean, var_pop(v) AS variance
FROM (SELECT src_file,
             CASE WHEN regexp_full_match(price, '[0-9]+') THEN CAST(price AS DOUBLE) END AS v
      FROM listings) t
GROUP BY src_file
"""

MERGED_PRICE_MOMENTS_SQL = PRICE_COUNT_MEAN_VARIANCE_SQL

PRICE_MOMENTS_BY_DISTRICT_SQL = """
SELECT neighbourhood_group, room_type, count(*) AS n, avg(CAST(price AS DOUBLE)) AS mean,
       var_pop(CAST(price AS DOUBLE)) AS variance
FROM listings WHERE regexp_full_match(price, '[0-9]+')
GROUP BY neighbourhood_group, room_type
"""

PRICE_MOMENTS_BY_HOST_SQL = """
SELECT host_id, count(*) AS n, avg(CAST(price AS DOUBLE)) AS mean,
       var_pop(CAST(price AS DOUBLE)) AS variance
FROM listings WHERE regexp_full_match(price, '[0-9]+')
GROUP BY host_id
"""

LISTING_PRICE_FIELD_SQL = "SELECT src_file, id, price FROM listings"

LISTING_DUPLICATE_RECORDS_SQL = """
WITH v AS (SELECT *, count(*) AS copies FROM listings GROUP BY ALL),
i AS (SELECT src_file, id, count(*) AS versions, sum(copies) AS rows FROM v GROUP BY src_file, id)
SELECT src_file, CAST(sum(rows) AS BIGINT) AS records, CAST(sum(versions) AS BIGINT) AS distinct_records,
       CAST(sum(rows) - sum(versions) AS BIGINT) AS repeated_records,
       count(*) FILTER (WHERE versions > 1) AS reused_ids
FROM i GROUP BY src_file
"""

PRICE_MOMENTS_BY_MONTH_SQL = """
WITH v AS (
  SELECT last_review, CAST(price AS DOUBLE) AS price_value,
         CASE WHEN regexp_full_match(last_review, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(last_review AS DATE) END AS day
  FROM listings WHERE regexp_full_match(price, '[0-9]+'))
SELECT CASE WHEN last_review IS NULL THEN 'missing'
            WHEN day IS NULL THEN 'invalid'
            WHEN day < DATE '2015-01-01' OR day > DATE '2024-12-31' THEN 'out_of_span'
            ELSE strftime(day, '%Y-%m') END AS review_month,
       count(price_value) AS n, avg(price_value) AS mean, var_pop(price_value) AS variance
FROM v GROUP BY 1
"""

LISTING_REJECT_REASONS_SQL = """
SELECT src_file,
       CASE WHEN price IS NULL THEN 'missing'
            WHEN price = '' THEN 'blank'
            WHEN price = 'price' THEN 'header'
            WHEN regexp_full_match(price, '[-+][0-9]+([.][0-9]+)?') THEN 'signed'
            WHEN regexp_full_match(price, '[0-9]+[.][0-9]+') THEN 'decimal'
            WHEN regexp_full_match(price, '[ \t]+[0-9]+[ \t]*') OR regexp_full_match(price, '[0-9]+[ \t]+') THEN 'padded'
            WHEN regexp_matches(price, '^[$€£][0-9]') THEN 'currency'
            WHEN regexp_full_match(price, '[0-9]{1,3}(,[0-9]{3})+') THEN 'separator'
            WHEN regexp_full_match(price, '\\p{Nd}+') THEN 'non_ascii_digit'
            ELSE 'other' END AS reason,
       count(*) AS rows
FROM listings WHERE price IS NULL OR NOT regexp_full_match(price, '[0-9]+')
GROUP BY ALL
"""

LISTING_PRICE_OUTLIERS_SQL = """
WITH p AS (SELECT src_file, id, neighbourhood_group, room_type, CAST(price AS DOUBLE) AS price
           FROM listings WHERE regexp_full_match(price, '[0-9]+')),
s AS (SELECT *, avg(price) OVER g AS mean, var_pop(price) OVER g AS variance FROM p
      WINDOW g AS (PARTITION BY neighbourhood_group, room_type))
SELECT src_file, id, neighbourhood_group, room_type, price, (price - mean) / sqrt(variance) AS score
FROM s WHERE variance > 0 AND price - mean > 3 * sqrt(variance)
"""

_SQL_PATTERNS = {_DIGITS: "[0-9]+", _DECIMAL: "-?[0-9]+([.][0-9]+)?", DATE_TEXT: "[0-9]{4}-[0-9]{2}-[0-9]{2}"}
_SQL_TYPED = {
    c: f"CASE WHEN regexp_full_match({c}, '{_SQL_PATTERNS[pattern]}') THEN TRY_CAST({c} AS {kind}) END"
    for c, (pattern, kind) in TYPED_FIELDS.items()
}
LISTING_TYPED_LOAD_SQL = (
    "SELECT " + ", ".join(f"{_SQL_TYPED[c]} AS {c}" if c in _SQL_TYPED else c for c in [*LISTING_FIELDS, "src_file"]) + ", CAST("
    + " + ".join(f"CASE WHEN {c} <> '' AND ({value}) IS NULL THEN 1 ELSE 0 END" for c, value in _SQL_TYPED.items())
    + " AS INTEGER) AS lost_values FROM (SELECT DISTINCT "
    + ", ".join([*LISTING_FIELDS, "src_file"]) + " FROM listings WHERE id <> 'id')"
)

LISTING_EXPORT_DRIFT_SQL = """
WITH v AS (SELECT src_file, CAST(price AS DOUBLE) AS p FROM listings WHERE regexp_full_match(price, '[0-9]+')),
f AS (SELECT src_file, count(*) FILTER (regexp_full_match(price, '[0-9]+')) AS n FROM listings GROUP BY src_file),
a AS (SELECT p, count(*) AS k FROM v GROUP BY p),
c AS (SELECT src_file, p, count(*) AS k FROM v GROUP BY ALL),
x AS (SELECT f.src_file, f.n, (SELECT count(*) FROM v) - f.n AS others, a.p, coalesce(c.k, 0) AS own, a.k AS everyone
      FROM f CROSS JOIN a LEFT JOIN c ON c.src_file = f.src_file AND c.p = a.p WHERE f.n > 0),
y AS (SELECT src_file, n, others, p, sum(own) OVER w AS own, sum(everyone) OVER w AS everyone FROM x
      WINDOW w AS (PARTITION BY src_file ORDER BY p)),
z AS (SELECT *, abs(own * others - (everyone - own) * n) AS apart FROM y WHERE others > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY src_file ORDER BY apart DESC, p) AS place FROM z)
SELECT f.src_file, f.n, r.apart / (r.n * r.others) AS gap, r.p AS at_price
FROM f LEFT JOIN r ON r.src_file = f.src_file AND r.place = 1
"""

LISTING_PRICE_MAP_SQL = r"""
WITH t AS (
  SELECT CAST(floor(CAST(latitude AS DECIMAL(38, 20)) * 100) AS INT) AS cell_lat,
         CAST(floor(CAST(longitude AS DECIMAL(38, 20)) * 100) AS INT) AS cell_lon, room_type, CAST(price AS DOUBLE) AS price
  FROM listings
  WHERE regexp_full_match(price, '[0-9]+') AND regexp_full_match(latitude, '-?[0-9]+([.][0-9]+)?')
    AND regexp_full_match(longitude, '-?[0-9]+([.][0-9]+)?')
    AND TRY_CAST(latitude AS DECIMAL(38, 20)) BETWEEN -90 AND 90 AND TRY_CAST(longitude AS DECIMAL(38, 20)) BETWEEN -180 AND 180
),
cells AS (SELECT cell_lat, cell_lon, room_type, count(*) AS listings FROM t GROUP BY ALL)
SELECT c.cell_lat, c.cell_lon, c.room_type, c.listings, count(*) AS area_listings, median(t.price) AS median_price
FROM cells c JOIN t ON t.room_type IS NOT DISTINCT FROM c.room_type AND abs(t.cell_lat - c.cell_lat) <= 1 AND abs(t.cell_lon - c.cell_lon) <= 1
GROUP BY ALL
"""
