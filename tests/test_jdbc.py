"""The all-or-nothing database append against a stub connection; no database runs."""

from __future__ import annotations

import pytest

from seatwise.sinks import jdbc
from tests.rows import ROW_A, current_df


class StubConnection:
    """Holds table names in upper case, as some databases do, and notes the statements it is given."""

    def __init__(self, *tables: tuple[str, str]):
        self.tables, self.statements, self.closed = set(tables), [], False

    def getMetaData(self):
        return self

    def createStatement(self):
        return self

    def getTables(self, catalog, schema, name, kinds):
        found = any(name == t and schema in (None, s) for s, t in self.tables)
        return type("Rows", (), {"next": lambda rows: found})()

    def executeUpdate(self, sql):
        self.statements.append(sql)
        return 0

    def close(self):
        self.closed = True


def test_tables_are_found_by_schema_and_name():
    conn = StubConnection(("MART", "YOY_LOAD"))
    assert jdbc._exists(conn, "mart.yoy_load") and jdbc._exists(conn, "yoy_load")
    assert not jdbc._exists(conn, "other.yoy_load") and not jdbc._exists(conn, "mart.yoy")


def test_a_failed_write_drops_its_helper_table(spark, monkeypatch):
    conn = StubConnection()

    def fail(writer, url, table):
        conn.tables.add(tuple(table.upper().split(".")))
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(jdbc, "_connection", lambda *_: conn)
    monkeypatch.setattr("pyspark.sql.readwriter.DataFrameWriter.jdbc", fail)
    with pytest.raises(jdbc.PublishError, match="stopped for the test"):
        jdbc.transactional_append(current_df(spark, [ROW_A]), "jdbc:stub", "mart.yoy", staging_table="mart.helper")
    assert conn.statements == ["DROP TABLE mart.helper"] and conn.closed


def test_a_table_of_another_load_is_left_alone(spark, monkeypatch):
    conn = StubConnection(("MART", "HELPER"))
    monkeypatch.setattr(jdbc, "_connection", lambda *_: conn)
    with pytest.raises(jdbc.PublishError, match="exists already"):
        jdbc.transactional_append(current_df(spark, [ROW_A]), "jdbc:stub", "mart.yoy", staging_table="mart.helper")
    assert conn.statements == []
