from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from tessera.functions.rounding import java_2f, python_2f, python_short
from tessera.functions.text import split_pieces, strip_blanks
from tessera.plans import ratings as plans


def _format(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    return [(r.p, r.j) for r in df.select(python_2f("x").alias("p"), java_2f("x").alias("j")).collect()]


def test_rounding_rules_on_known_ties(spark):
    got = _format(spark, [3.125, 2.675, 4.025, 0.005, -3.125, 0.0, 5.0])
    assert got == [("3.12", "3.13"), ("2.67", "2.68"), ("4.03", "4.03"), ("0.01", "0.01"),
                   ("-3.12", "-3.13"), ("0.00", "0.00"), ("5.00", "5.00")]


half_star_means = st.lists(st.integers(min_value=1, max_value=10), min_size=1, max_size=400).map(
    lambda xs: sum(x / 2 for x in xs) / len(xs)
)


@settings(max_examples=300, deadline=None)
@given(st.lists(half_star_means, min_size=1, max_size=60))
def test_rounding_matches_python_and_java_rules(spark, values):
    got = _format(spark, values)
    for v, (p, j) in zip(values, got):
        assert p == f"{v:.2f}"
        assert j == str(Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=40))
def test_python_rounding_on_arbitrary_doubles(spark, values):
    got = _format(spark, values)
    assert [p for p, _ in got] == [f"{v:.2f}" if f"{v:.2f}" != "-0.00" else "0.00" for v in values]


def test_split_and_strip(spark):
    df = spark.createDataFrame([("a|b||c",), (None,), ("",), (" \\tx\\r\\n ",)], "s string")
    got = [(r.p, r.t) for r in df.select(split_pieces("s").alias("p"), strip_blanks("s").alias("t")).collect()]
    assert got[0][0] == ["a", "b", "c"] and got[1][0] == [] and got[2][0] == []


def test_year_in_a_named_zone(spark):
    ratings = spark.createDataFrame([Row(user_id=1, movie_id=1, rating=3.0, ts=1577833200, file_no=1)],
                                    "user_id bigint, movie_id bigint, rating double, ts bigint, file_no int")
    assert plans.yearly_rating_stats(ratings).first().year == 2019
    assert plans.yearly_rating_stats(ratings, tz="Asia/Ho_Chi_Minh").first().year == 2020


ratings_rows = st.lists(
    st.tuples(st.integers(1, 6), st.integers(1, 8), st.one_of(st.none(), st.integers(0, 12).map(lambda x: x / 2)),
              st.integers(1, 2)),
    min_size=1, max_size=80,
)


@settings(max_examples=25, deadline=None)
@given(ratings_rows, st.integers(1, 7))
def test_movie_stats_do_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame([(u, m, r, 0, f) for u, m, r, f in rows],
                               "user_id bigint, movie_id bigint, rating double, ts bigint, file_no int")
    movies = spark.createDataFrame([(m, f"M{m}", "A|B") for m in range(1, 6)], "movie_id bigint, title string, genres string")
    one = sorted(tuple(r) for r in plans.movie_rating_stats(df.coalesce(1), movies).collect())
    many = sorted(tuple(r) for r in plans.movie_rating_stats(df.repartition(parts), movies).collect())
    assert one == many
    want = {}
    for u, m, r, f in rows:
        if r is not None:
            want.setdefault(m, []).append(r)
    assert {m: (s, n) for m, _, s, n in [(r[0], r[1], r[2], r[3]) for r in one]} == {
        m: (sum(v) / len(v), len(v)) for m, v in want.items()
    }


@settings(max_examples=100, deadline=None)
@given(st.lists(half_star_means, min_size=1, max_size=40))
def test_short_form_matches_python_str_of_round(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.s for r in df.select(python_short("x").alias("s")).collect()]
    assert got == [str(round(v, 2)) for v in values]
