from __future__ import annotations

import math
from fractions import Fraction
from statistics import median

import numpy as np
import pytest

from duck_rows import assert_same_rows, duck_for
from quarry.plans import listings as L


def _digits(text) -> bool:
    return bool(text) and text.isascii() and text.isdigit()


def test_map_equals_exact_fractions(spark):
    places = [("45.53", "-73.611"), ("45.53", "-73.62"), ("45.5399999999999999999999999999999999999999999", "-73.6"), ("45.55", "-73.61"), ("-0", "0.009"), ("-0.001", "0"),
              ("90", "180"), ("90.0000", "-180.0"), ("-90", "7")]
    unusable = [("90.0000001", "0"), ("-90.001", "0"), (" 45.53", "0"), ("45.", "0"), ("9" * 30, "0"), (None, "0"), ("1", "-180.01"), ("", "1")]
    rows = [(*p, room, str(10 * i + 7 * j)) for i, p in enumerate(places) for j in range(4) for room in ("a", None, "b")[: 1 + j]]
    rows += [(*p, "a", "50") for p in unusable] + [("45.53", "-73.611", "a", "$5"), ("45.53", "-73.611", "c", None)]
    used = [(math.floor(Fraction(a) * 100), math.floor(Fraction(b) * 100), room, float(price)) for a, b, room, price in rows if (a, b) in places and _digits(price)]
    expected = {}
    for x, y, room, _ in used:
        area = [p for a, b, r, p in used if r == room and abs(a - x) <= 1 and abs(b - y) <= 1]
        expected[x, y, room] = (sum(u[:3] == (x, y, room) for u in used), len(area), median(area))
    found = L.price_map(spark.createDataFrame(rows, "latitude string, longitude string, room_type string, price string").repartition(3))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == expected
    assert found.columns == ["cell_lat", "cell_lon", "room_type", "listings", "area_listings", "median_price"]


def test_map_of_the_listings_equals_sql(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        assert_same_rows(L.listing_price_map(spark, tables), duck_for(tables), L.LISTING_PRICE_MAP_SQL)


def test_predicted_prices_equal_solved_equations(spark, tmp_path):
    rng = np.random.default_rng(4)
    areas, rooms = ["x", "X", None, "", "NULL"], ["a", "b"]
    rows = [("f", str(i), str(int(rng.integers(0, 400))), str(int(rng.integers(1, 30))), str(int(rng.integers(0, 99))), "365", areas[int(rng.integers(5))], rooms[i % 2]) for i in range(400)]
    rows += rows[:30] + [("f", "900", "-5", "1", "1", "1", "x", "a"), ("f", "901", "5", "1 ", "1", "1", "x", "a"), ("f", "902", "5", "1", None, "1", "x", "a")]
    names = ["src_file", "id", "price", *L.MODEL_NUMBERS, *L.MODEL_CATEGORIES]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in names))
    ids = df.select("id", (L.seeded_unit(42, L.F.col("id")) < 0.8).alias("t")).distinct()
    in_training = {r["id"]: r["t"] for r in ids.collect()}
    held_out = next(i for i in in_training if not in_training[i] and int(i) < 400)
    rows = [(*r[:6], "only in the test rows", r[7]) if r[1] == held_out else r for r in rows]
    found, report = L.predict_prices(spark.createDataFrame(rows, df.schema).repartition(3), str(tmp_path))

    usable = [r for r in rows if all(_digits(v) for v in r[2:6])]
    train = np.array([in_training[r[1]] for r in usable])
    x = np.array([[*map(float, r[3:6]), *[r[6] == a for a in areas], *[r[7] == c for c in rooms]] for r in usable], float)
    y = np.log1p([float(r[2]) for r in usable])
    deviation = x[train].std(axis=0, ddof=1)
    z = np.divide(x - x[train].mean(axis=0), deviation, out=np.zeros_like(x), where=deviation > 0)
    w = np.linalg.solve(z[train].T @ z[train] / train.sum() + 0.05 * np.eye(z.shape[1]), z[train].T @ (y[train] - y[train].mean()) / train.sum())
    expected = z[~train] @ w + y[train].mean()
    got = sorted((r["id"], r["label"], r["prediction"]) for r in found.collect())
    want = sorted((r[1], a, b) for r, a, b in zip([r for r, t in zip(usable, train) if not t], y[~train], expected))
    assert [g[0] for g in got] == [v[0] for v in want]
    np.testing.assert_allclose([g[1:] for g in got], [v[1:] for v in want], atol=1e-6)
    assert report.first()["r2"] == pytest.approx(1 - np.mean((y[~train] - expected) ** 2) / y[~train].var(), abs=1e-6)


def _listings(spark, rows):
    names = ["src_file", "id", "price", *L.MODEL_NUMBERS, *L.MODEL_CATEGORIES]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in names))


def test_the_model_reads_the_listings_twice(spark, tmp_path):
    """Once to learn from them and once to predict."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    df = _listings(spark, [("f", str(i), str(i % 90), str(i % 7), "3", "9", f"area {i % 5}", None) for i in range(200)])
    predicted, report = L.predict_prices(df.mapInArrow(counted, df.schema), str(tmp_path))
    assert predicted.count() == report.first()["test_rows"] > 0
    assert read.value == 2 * 200


def test_equal_prices_are_predicted_and_unusable_training_rows_refused(spark, tmp_path):
    same = _listings(spark, [("f", str(i), "70", "2", "3", "9", "area", "room") for i in range(60)] + [("f", None, "1", "1", "1", "1", "area", "room")])
    predicted = L.predict_prices(same, str(tmp_path / "same"))[0].collect()
    assert predicted and all(r["prediction"] == pytest.approx(math.log(71), abs=1e-12) for r in predicted)
    for name, rows in (("none", same.where("false")), ("endless", same.withColumn("price", L.F.lit("9" * 400)))):
        with pytest.raises(ValueError):
            L.predict_prices(rows, str(tmp_path / name))
