from __future__ import annotations

from collections import Counter, defaultdict

from duck_rows import assert_same_rows, duck_for
from quarry.operators.catalogue import clean_catalogue
from quarry.operators.classify import LABELS
from quarry.operators.drift import distribution_gaps, running_counts
from quarry.plans import artists as A
from quarry.plans import comments as C
from quarry.plans import listings as L
from quarry.sources.artist_lines import ARTIST_COLUMNS


def _filled(text):
    return (text.strip(" ") or None) if text is not None else None


def _least(values):
    return min((v for v in values if v is not None), default=None, key=lambda v: v.encode() if isinstance(v, str) else v)


def _most(values):
    return max((v for v in values if v is not None), default=None)


def _clean(rows) -> dict:
    spellings, by_id = defaultdict(Counter), defaultdict(list)
    for r in rows:
        by_id[r["mdid"]].append(r)
        for tag in filter(None, map(_filled, r["tags_lastfm"] or [])):
            spellings[tag.lower()][tag] += 1
    best = {key: min(found, key=lambda t: (-found[t], t.encode())) for key, found in spellings.items()}
    out = {}
    for mdid, own in by_id.items():
        countries = [next(filter(None, map(_filled, r["country_lastfm"] or [])), None) for r in own]
        tags = {best[t.lower()] for r in own for t in map(_filled, r["tags_lastfm"] or []) if t}
        name = _least(_filled(r["artist_mb"]) for r in own) or _least(_filled(r["artist_lastfm"]) for r in own)
        country = _least(_filled(r["country_mb"]) for r in own) or _least(countries)
        out[mdid] = (name, country, _most(r["listeners_lastfm"] for r in own), _most(r["scrobbles_lastfm"] for r in own),
                     sorted(tags, key=str.encode), len(own), len({repr(r) for r in own}))
    return out


def test_clean_catalogue_equals_plain_python(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        df = A.artists(spark, tables).select(*ARTIST_COLUMNS)
        records, conflicts = clean_catalogue(df)
        rows = df.collect()
        expected = _clean(rows)
        assert {r["mdid"]: tuple(r)[1:] for r in records.collect()} == expected
        assert Counter(map(repr, conflicts.collect())) == Counter(repr(r) for r in rows if expected[r["mdid"]][-1] > 1)


def test_export_drift_equals_sql(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        assert_same_rows(L.listing_export_drift(spark, tables), duck_for(tables), L.LISTING_EXPORT_DRIFT_SQL)


def test_gaps_of_two_groups_agree_and_groups_without_values_have_none(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 5000.0), ("b", 2.0), ("b", 3.0), ("b", 9000.0), ("c", None)]
    found = {r[0]: tuple(r)[1:] for r in distribution_gaps(spark.createDataFrame(rows, "g string, x double"), "g", "x").collect()}
    assert found == {"a": (3, 1 / 3, 1.0), "b": (3, 1 / 3, 1.0), "c": (0, None, None)}
    alone = spark.createDataFrame([("a", 1.0)], "g string, x double")
    assert [tuple(r) for r in distribution_gaps(alone, "g", "x").collect()] == [("a", 1, None, None)]


def test_running_counts_span_ranges_of_values(spark):
    values = [(0, float(v), v % 3 + 1) for v in range(0, 90, 7)]
    found = running_counts(spark.createDataFrame(values, "g int, value double, n long"), ["g"], width=10.0).orderBy("value").collect()
    assert [r["upto"] for r in found] == [sum(n for _, _, n in values[: i + 1]) for i in range(len(values))]
    assert [r["before"] for r in found] == [None, *(v for _, v, _ in values[:-1])]


def test_label_words_equal_counting_comments(spark, small_dir):
    docs = [(set(w) - {""}, r) for w, r in zip((r["words"] for r in C.with_words(C.user_comments(spark, small_dir)).collect()), C.user_comments(spark, small_dir).collect())]
    expected = []
    for l in LABELS:
        positive, negative = [w for w, r in docs if r[l]], [w for w, r in docs if not r[l]]
        if positive and negative:
            p, n = Counter(x for w in positive for x in w), Counter(x for w in negative for x in w)
            ranked = sorted((-(p[x] * len(negative) - n[x] * len(positive)), x) for x in p)
            expected += [(l, i + 1, x, p[x], n[x]) for i, (apart, x) in enumerate(ranked[:20]) if apart < 0]
    assert sorted(tuple(r)[:5] for r in C.toxic_label_words(spark, small_dir).collect()) == sorted(expected)
    assert C.label_words(C.with_words(C.user_comments(spark, small_dir)).where("false"), "words", LABELS).collect() == []
