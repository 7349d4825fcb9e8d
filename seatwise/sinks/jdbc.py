"""All-or-nothing appends into a table of an external SQL database.

Spark's JDBC writer commits each partition on its own, so a failed job can
leave part of its rows behind.  To append all or nothing, the rows are first
written in parallel into a helper table created for this load, then moved
into the target by one ``INSERT ... SELECT`` inside a single database
transaction, and the helper table is dropped whatever happens.  A retried
task can write its partition twice into the helper table, so the helper's row
count is compared with the rows written before anything is published.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


class PublishError(RuntimeError):
    """The append was rolled back; the target holds exactly its earlier rows."""


def _connection(df: DataFrame, url: str, properties: Mapping[str, str]):
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k not in ("driver", "isolationLevel", "batchsize"):
            props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, props)


def _execute(conn, sql: str) -> int:
    stmt = conn.createStatement()
    try:
        return stmt.executeUpdate(sql)
    finally:
        stmt.close()


def _count(conn, table: str) -> int:
    stmt = conn.createStatement()
    try:
        rs = stmt.executeQuery(f"SELECT COUNT(*) FROM {table}")
        rs.next()
        return rs.getLong(1)
    finally:
        stmt.close()


def transactional_append(df: DataFrame, url: str, table: str,
                         properties: Mapping[str, str] | None = None,
                         staging_table: str | None = None) -> int:
    """Append ``df`` to the database table ``table`` by column position, all or nothing.

    Returns the rows appended.  On any failure (a task, a rejected row, a
    constraint) the transaction is rolled back, the helper table is dropped
    and ``PublishError`` is raised.
    """
    props = dict(properties or {})
    helper = staging_table or f"{table}_load_{uuid.uuid4().hex[:12]}"
    obs = Observation("staged")
    conn = _connection(df, url, props)
    ours = False
    try:
        if _exists(conn, helper):
            raise PublishError(f"helper table {helper} exists already; it may belong to another load")
        ours = True
        # The helper table takes the rows' own column names and types.
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        for k, v in props.items():
            writer = writer.option(k, v)
        writer.jdbc(url, helper)
        written = int(obs.get["rows"])
        if _count(conn, helper) != written:
            raise PublishError(f"helper table {helper} holds a different number of rows "
                               f"than were written ({written}); a task may have run twice")
        conn.setAutoCommit(False)
        try:
            _execute(conn, f"INSERT INTO {table} SELECT * FROM {helper}")
            conn.commit()
        except Exception as exc:
            conn.rollback()
            raise PublishError(f"append to {table} rolled back: {exc}") from exc
        finally:
            conn.setAutoCommit(True)
        return written
    except PublishError:
        raise
    except Exception as exc:
        raise PublishError(f"append to {table} failed before publishing: {exc}") from exc
    finally:
        if ours and _exists(conn, helper):
            _execute(conn, f"DROP TABLE {helper}")
        conn.close()


def _exists(conn, table: str) -> bool:
    """Whether the database lists ``table``, which may carry its schema's name.

    Databases store unquoted names in upper or lower case.
    """
    *schema, name = table.split(".")
    meta = conn.getMetaData()
    return any(meta.getTables(None, case(schema[-1]) if schema else None, case(name), None).next()
               for case in (str, str.upper, str.lower))
