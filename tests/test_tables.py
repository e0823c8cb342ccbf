"""Versioned writes, staging tables and views."""

from __future__ import annotations

import pytest

from quarry.sources.tables import (
    insert_by_position,
    new_location,
    publish_view,
    private_name,
    recreate_staging_table,
    work_root,
    write_version,
)


def test_work_root_comes_from_the_session(spark):
    assert work_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_versions_never_share_a_folder(spark):
    df = spark.createDataFrame([(1, "a")], "n int, s string")
    first, second = new_location(spark, "tables", "t"), new_location(spark, "tables", "t")
    assert first != second
    a = write_version(df, "versions_test")
    b = write_version(df.union(df), "versions_test")
    assert a.count() == 1 and b.count() == 2
    assert a.inputFiles()[0].rsplit("/", 1)[0] != b.inputFiles()[0].rsplit("/", 1)[0]


def test_staging_rerun_replaces_rows(spark):
    ddl = "label VARCHAR(5), amount DECIMAL(18,0), n INT"
    rows = spark.createDataFrame([("ab", 12.4, 3), ("cd", 7.6, None)], "label string, amount double, n long")
    for _ in range(2):
        recreate_staging_table(spark, "staging_test", ddl)
        staged = insert_by_position(rows, "staging_test")
        assert staged.count() == 2
    values = sorted((r["label"], int(r["amount"]), r["n"]) for r in staged.collect())
    assert values == [("ab", 12, 3), ("cd", 8, None)]
    assert [f.dataType.simpleString() for f in staged.schema.fields] == ["string", "decimal(18,0)", "int"]


def test_staging_insert_checks_column_count(spark):
    recreate_staging_table(spark, "staging_count_test", "a INT, b INT")
    with pytest.raises(ValueError):
        insert_by_position(spark.createDataFrame([(1,)], "a int"), "staging_count_test")


def test_staging_rejects_text_longer_than_declared(spark):
    recreate_staging_table(spark, "staging_width_test", "label VARCHAR(3)")
    with pytest.raises(Exception):
        insert_by_position(spark.createDataFrame([("abcdef",)], "label string"), "staging_width_test").collect()


def test_views_are_replaced(spark):
    publish_view(spark.createDataFrame([(1,)], "n int"), "view_test")
    view = publish_view(spark.createDataFrame([(1,), (2,)], "n int"), "view_test")
    assert view.count() == 2 and spark.table("view_test").count() == 2


def test_staging_tables_of_two_sessions(spark):
    other = spark.newSession()
    assert private_name(spark, "t") == private_name(spark, "t") != private_name(other, "t")
    for i, session in enumerate((spark, other)):
        recreate_staging_table(session, private_name(session, "private_test"), "a INT")
        insert_by_position(session.createDataFrame([(i,)], "a int"), private_name(session, "private_test"))
    assert [s.table(private_name(s, "private_test")).first().a for s in (spark, other)] == [0, 1]
