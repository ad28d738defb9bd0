from __future__ import annotations

import datetime
import re
from collections import Counter, defaultdict

import pytest

from duck_rows import assert_same_rows, duck_for
from quarry.plans import listings as L

COLUMNS = [*L.LISTING_FIELDS, "src_file"]
SCHEMA = ", ".join(f"{c} string" for c in COLUMNS)


def _record(**fields) -> tuple:
    plain = {
        "id": "1", "name": "A, \"room\"\n", "host_id": "9", "host_name": "", "neighbourhood_group": "North", "neighbourhood": "x", "latitude": "40.5",
        "longitude": "-73.25", "room_type": "Private room", "price": "80", "minimum_nights": "2", "number_of_reviews": "0", "last_review": "2020-02-29",
        "reviews_per_month": "0.5", "calculated_host_listings_count": "1", "availability_365": "365", "src_file": "f1",
    }
    return tuple((plain | fields)[c] for c in COLUMNS)


ODD = [
    _record(), _record(), _record(name=None), _record(name=None), _record(src_file="f2"),
    tuple("src" if c == "src_file" else c for c in COLUMNS), tuple("src" if c == "src_file" else c for c in COLUMNS),
    _record(id="2", price=" 80", minimum_nights="2147483648", last_review="2021-02-29", latitude=".5"),
    _record(id="3", price="", minimum_nights="2147483647", last_review="29/02/2020", longitude="1.", reviews_per_month=None),
    _record(id="4", price="٣", availability_365="-1", number_of_reviews="007", latitude="-0", last_review="2020-02-29\n"),
]


def _typed(c: str, text: str | None):
    """A field's value by plain Python, or None."""
    kinds = {"double": float, "int": int, "date": datetime.date.fromisoformat}
    if c not in L.TYPED_FIELDS:
        return text
    pattern = {"price": "[0-9]+", "last_review": "[0-9]{4}-[0-9]{2}-[0-9]{2}"}.get(c, "[0-9]+" if L.TYPED_FIELDS[c][1] == "int" else r"-?[0-9]+(\.[0-9]+)?")
    if text is None or not re.fullmatch(pattern, text, re.ASCII):
        return None
    try:
        value = kinds[L.TYPED_FIELDS[c][1]](text)
    except ValueError:
        return None
    return None if L.TYPED_FIELDS[c][1] == "int" and value > 2**31 - 1 else value


def test_typed_table_and_quarantine_equal_plain_python(spark, tmp_path):
    table, quarantine = L.load_typed_listings(spark.createDataFrame(ODD, SCHEMA).repartition(3), str(tmp_path))
    typed, lost = Counter(), Counter()
    for row in {r for r in ODD if r[0] != "id"}:
        values = [_typed(c, text) for c, text in zip(COLUMNS, row)]
        n = sum(v is None and text not in (None, "") for v, text in zip(values, row))
        typed[(*values, n)] += 1
        if n:
            lost[(*row, n)] += 1
    assert Counter(map(tuple, table.collect())) == typed
    assert Counter(map(tuple, quarantine.collect())) == lost and len(lost) == 3
    assert table.columns == quarantine.columns == [*COLUMNS, "lost_values"]


def test_price_outliers_equal_direct_calculation(spark):
    rows = [(f"f{i}", str(i), group, room, price) for i, (group, room, price) in enumerate(
        [("n", "a", "10")] * 30 + [("n", "a", "11")] * 30 + [("n", "a", "500"), ("n", "a", "500"), ("n", "a", "$900"), ("n", "a", None)]
        + [(None, None, "5")] * 20 + [(None, None, "6"), ("s", "a", "7"), ("s", "a", "7"), ("n", None, "9999"), ("", "a", "1")]
    )]
    df = spark.createDataFrame(rows, "src_file string, id string, neighbourhood_group string, room_type string, price string")
    groups = defaultdict(list)
    for *_, group, room, price in rows:
        if price and price.isdigit():
            groups[group, room].append(float(price))
    expected = {}
    for _, i, group, room, price in rows:
        if price and price.isdigit():
            own = groups[group, room]
            mean = sum(own) / len(own)
            deviation = (sum((x - mean) ** 2 for x in own) / len(own)) ** 0.5
            if deviation and (float(price) - mean) / deviation > 3:
                expected[i] = (float(price) - mean) / deviation
    found = {r["id"]: r["score"] for r in L.price_outliers(df, ["neighbourhood_group", "room_type"]).collect()}
    assert found == {i: pytest.approx(score) for i, score in expected.items()} and len(found) == 3


@pytest.mark.parametrize("query, sql", [(L.listing_price_outliers, L.LISTING_PRICE_OUTLIERS_SQL), (L.listing_typed_load_job, L.LISTING_TYPED_LOAD_SQL)])
def test_queries_equal_sql(spark, small_dir, odd_dir, query, sql):
    for tables in (small_dir, odd_dir):
        assert_same_rows(query(spark, tables), duck_for(tables), sql)
