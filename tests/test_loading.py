import os
import tempfile

import pytest

from tessera.jobs import loading
from tessera.jobs.loading import load_text_files, main, profile_columns
from tessera.sources.tables import read_table


def _file(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)
    return path


def test_text_files_become_tables_and_unusable_lines_are_set_aside(spark):
    # Lines made up for the test, some of them damaged on purpose.
    folder = tempfile.mkdtemp(prefix="load-", dir="/tmp")
    first = _file(folder, "r1.txt", "1, 10 ,4.5,99\n1,10,4.5,99\nx,10,4.5,99\n2,10,,99\n")
    second = _file(folder, "r2.txt", "3,11,2,,extra\n")
    movies = _file(folder, "m.txt", "10, Heat ,Crime\n11,One, Two,Drama\n")
    reviews = _file(folder, "h.txt", "id;review;aspect;category;sentiment\n1; good ;ROOM;;positive\n")
    tables = os.path.join(folder, "tables")
    main([tables, f"ratings={first},{second}", f"movies={movies}", f"hotel_reviews={reviews}"])
    rows = lambda name: sorted(map(tuple, read_table(spark, tables, name).collect()), key=str)
    assert rows("ratings") == [(1, 10, 4.5, 99, 1), (1, 10, 4.5, 99, 1), (3, 11, 2.0, None, 2)]
    assert rows("movies") == [(10, "Heat", "Crime"), (11, "One", "Two")]
    assert rows("hotel_reviews") == [("1", " good ", "ROOM", None, "positive")]
    aside = spark.read.parquet(os.path.join(tables, "ratings_unusable.parquet")).collect()
    assert sorted(r.value for r in aside) == ["2,10,,99", "x,10,4.5,99"]
    profile = {r.column_name: tuple(r)[2:] for r in profile_columns(read_table(spark, tables, "ratings"), "ratings").collect()}
    assert profile["user_id"] == (3, 3, 2) and profile["ts"] == (3, 2, 1)
    empty = profile_columns(read_table(spark, tables, "movies").limit(0), "movies").collect()
    assert {tuple(r)[2:] for r in empty} == {(0, 0, 0)} and len(empty) == 3
    with pytest.raises(Exception, match="unusable line for ratings"):
        load_text_files(spark, {"ratings": [first]}, os.path.join(folder, "strict"), on_error="fail")


def test_files_are_read_again_only_for_unusable_lines_and_lines_are_split_once(spark, monkeypatch):
    # Lines made up for the test, one of them damaged on purpose.
    folder = tempfile.mkdtemp(prefix="load-", dir="/tmp")
    files = {
        "movies": [_file(folder, "m.txt", "10,Heat,Crime\n\n")],
        "users": [_file(folder, "u.txt", "")],
        "ratings": [_file(folder, "r.txt", "1,10,4.5,99\n1,10,x,99\n,,3,\n")],
    }
    written, write = {}, loading.write_table

    def keep(df, path):
        written[os.path.basename(path).removesuffix(".parquet")] = df
        return write(df, path)

    monkeypatch.setattr(loading, "write_table", keep)
    load_text_files(spark, files, os.path.join(folder, "tables"))
    assert {name for name, df in written.items() if df.inputFiles()} == {"movies", "users", "ratings", "ratings_unusable"}
    plans = {name: df._jdf.queryExecution().optimizedPlan().toString() for name, df in written.items()}
    assert {name: plan.count("split(") for name, plan in plans.items() if "split(" in plan} == {"movies": 1, "users": 1, "ratings": 1, "ratings_unusable": 1}
    rows = {name: sorted(map(tuple, spark.read.parquet(os.path.join(folder, "tables", f"{name}.parquet")).collect()), key=str) for name in written}
    assert rows == {
        "movies": [(10, "Heat", "Crime"), (None, None, None)], "movies_unusable": [], "users": [], "users_unusable": [],
        "ratings": [(1, 10, 4.5, 99, 1), (None, None, 3.0, None, 1)], "ratings_unusable": [("1,10,x,99",)],
    }
