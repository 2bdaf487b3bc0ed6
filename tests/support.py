"""Helpers for building small test datasets and comparing results against DuckDB."""

import contextlib
import io
import math
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillcraft
from tillcraft.settings import BUSINESS_DATE
from tillcraft.sources.schemas import SCHEMAS

SQL_FILES = {
    path.stem: path
    for path in sorted(Path(tillcraft.__file__).parent.rglob("sql/*.sql"))
}
TODAY = BUSINESS_DATE

# JDBC options for an embedded database that runs in the test JVM, so no server is needed.
EMBEDDED_DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def days_ago(days: int) -> date:
    return TODAY - timedelta(days=days)


def date_key(day: date | str) -> int:
    return (
        date.fromisoformat(day) if isinstance(day, str) else day
    ).toordinal() + 1_721_425


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls last and timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def has_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames are equal as multisets, including nested columns."""
    return Counter(map(repr, left.collect())) == Counter(
        map(repr, right.select(left.columns).collect())
    )


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        connection.sql(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_sql_file(sql_path: Path, data_dir: str) -> pa.Table:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql_path.read_text(encoding="utf-8")).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the named reference SQL query on the columns that query returns."""
    expected = run_sql_file(SQL_FILES[query_name], data_dir)
    assert_tables_equal(df.select(expected.column_names).toArrow(), expected)


# Default values for columns that a test row omits. Columns without a default are null.
COLUMN_DEFAULTS = {
    "sales_fact": {
        "order_number": 1,
        "item_sk": 1,
        "channel": "web",
        "sold_date_sk": date_key("2025-03-04"),
        "customer_sk": 1,
        "warehouse_sk": 1,
        "quantity": 1,
        "ext_sales_price": 10,
    },
    "returns_fact": {
        "order_number": 1,
        "item_sk": 1,
        "channel": "web",
        "return_quantity": 1,
        "return_amt": 10,
    },
    "inventory": {
        "inv_date_sk": date_key("2025-12-30"),
        "inv_item_sk": 1,
        "inv_warehouse_sk": 1,
    },
    "item_dim": {"i_item_sk": 1, "i_item_id": "I1"},
    "customer_dim": {"c_customer_sk": 1, "c_customer_id": "C1"},
    "sales_order": {
        "so_channel": "web",
        "so_customer_sk": 1,
        "so_placed_date": days_ago(20),
        "so_warehouse_sk": 1,
        "so_value": 10,
        "so_state": "placed",
    },
    "sales_line": {
        "sl_order_number": 1,
        "sl_line_no": 1,
        "sl_item_sk": 1,
        "sl_quantity": 1,
        "sl_unit_price": 10,
        "sl_ext_sales_price": 10,
        "sl_warehouse_sk": 1,
        "sl_sold_date": days_ago(20),
        "sl_customer_sk": 1,
        "sl_channel": "web",
    },
    "return_request_line": {
        "rl_request_number": 1,
        "rl_line_no": 1,
        "rr_order_number": 1,
        "rr_requested_date": days_ago(1),
        "rl_customer_sk": 1,
        "rl_item_sk": 1,
        "rl_quantity": 1,
        "rl_unit_price": 20,
        "rl_reason": "other",
        "rl_requested_resolution": "refund",
        "rl_state": "received",
    },
    "run_ledger": {
        "run_id": 1,
        "recipe": "decide_return",
        "as_of": utc_timestamp("2025-12-01"),
        "written_at": utc_timestamp("2025-12-01"),
    },
    "event_feed": {"feed_id": 1},
    "task_reply": {"task": "care", "replied_by": "agent"},
}

# The auto-increment column of each table, used unless a row sets the value explicitly.
SERIAL_COLUMNS = {
    "sales_order": "so_order_number",
    "return_request_line": "rl_line_id",
    "run_ledger": "entry_id",
    "event_feed": "seq",
    "master_data": "sk",
    "task_reply": "reply_id",
}


def write_dataset(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for table in SCHEMAS:
        append_file(
            data_dir,
            table,
            tables.get(table, calendar_rows() if table == "date_dim" else []),
        )
    return str(data_dir)


def append_file(data_dir: Path | str, table: str, records: list[dict]) -> None:
    """Append records to a table as a new Parquet file."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _build_table_with_defaults(table, records),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )


def overwrite_first_file(data_dir: Path | str, table: str, records: list[dict]) -> None:
    """Overwrite a table's first Parquet file to simulate an in-place update by the upstream system."""
    pq.write_table(
        _build_table_with_defaults(table, records),
        Path(data_dir, f"{table}.parquet", "0000.parquet"),
    )


def get_bytes_read(spark: SparkSession) -> int:
    """Return the total bytes a local-mode session has read from local files, per Hadoop's FileSystem statistics."""
    counters = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(counter.getBytesRead() for counter in counters)


def price(
    amount: str,
    valid_from: date | None = date(2024, 1, 1),
    valid_to: date | None = None,
    **scope,
) -> dict:
    """Build a price list entry. Defaults to an item's web price unless ``item_sk`` or ``channel`` is given."""
    return {
        "price": Decimal(amount),
        "valid_from": valid_from,
        "valid_to": valid_to,
        **(scope or {"channel": "web"}),
    }


def receipt(
    quantity: int | None,
    condition: str | None = "ok",
    day: date | None = TODAY,
    number: int = 1,
) -> dict:
    return {
        "receipt_id": number,
        "received_date": day,
        "quantity": quantity,
        "condition": condition,
    }


def obligation(line: int, kind: str, **fields) -> dict:
    return {
        "entry_type": "obligation",
        "subject": f'{{"line_id":{line}}}',
        "kind": kind,
        "state": "open",
        **fields,
    }


def event(kind: str, key: int, event_at: str, **fields) -> dict:
    key_field = "order_number" if kind.startswith(("order", "approval")) else "line_id"
    return {
        "kind": kind,
        "event_at": event_at,
        "payload": f'{{"{key_field}": {key}}}',
        **fields,
    }


# Per table: expressions that assign hot keys to a third of the rows, and the key that must stay unique.
# n is the row number.
HOT_KEYS = {
    "sales_fact": (
        """if(n % 3 = 0, 1, customer_sk) AS customer_sk, if(n % 3 = 1, 'web', channel) AS channel,
        CASE n % 3 WHEN 1 THEN 7 WHEN 2 THEN 30000000 + n ELSE order_number END AS order_number,
        CASE n % 3 WHEN 1 THEN n // 3 WHEN 2 THEN 1 ELSE item_sk END AS item_sk""",
        "channel, order_number, item_sk",
    ),
    "sales_order": (
        "if(n % 3 = 0, 1, so_customer_sk) AS so_customer_sk",
        "so_order_number",
    ),
    "sales_line": (
        """if(n % 3 = 0, hot_order, sl_order_number) AS sl_order_number, if(n % 3 = 0, n, sl_line_no) AS sl_line_no,
        if(n % 6 < 2, 1, sl_item_sk) AS sl_item_sk, if(n % 6 < 2, 2, sl_warehouse_sk) AS sl_warehouse_sk,
        if(n % 3 = 2, 1, sl_customer_sk) AS sl_customer_sk""",
        "sl_order_number, sl_line_no",
    ),
    "return_request_line": (
        """if(n % 3 = 0, 0, rl_request_number) AS rl_request_number,
        if(n % 3 = 0, hot_order, rr_order_number) AS rr_order_number,
        if(n % 3 = 0, 1, rl_customer_sk) AS rl_customer_sk, if(n % 6 < 2, 1, rl_item_sk) AS rl_item_sk""",
        "rl_line_id",
    ),
    "run_ledger": (
        r"""if(hash(entry_id) % 3 = 0, regexp_replace(subject, '\d+',
        if(subject LIKE '%order%', hot_order, hot_line)::VARCHAR), subject) AS subject,
        if(hash(entry_id) % 6 < 2, 1, run_id) AS run_id""",
        "n",
    ),
    "event_feed": (
        r"""if(n % 3 = 0, regexp_replace(payload, '\d+', if(payload LIKE '%order%', hot_order, hot_line)::VARCHAR),
        payload) AS payload""",
        "n",
    ),
}


def write_skewed_dataset(source: str, output_dir: Path) -> str:
    with connect_duckdb(source) as connection:
        hot_keys = """(SELECT min(so_order_number) FROM sales_order WHERE so_state = 'placed') AS hot_order,
            (SELECT min(rl_line_id) FROM return_request_line WHERE rl_state = 'awaiting_goods') AS hot_line"""
        for table in SCHEMAS:
            query = f"FROM {table}"
            if table in HOT_KEYS:
                skew_exprs, unique_key = HOT_KEYS[table]
                skewed_query = f"SELECT * REPLACE ({skew_exprs}) FROM (SELECT *, row_number() OVER () AS n, {hot_keys} FROM {table})"
                dedup_clause = f"QUALIFY row_number() OVER (PARTITION BY {unique_key} ORDER BY n) = 1"
                query = f"SELECT * EXCLUDE (n, hot_order, hot_line) FROM ({skewed_query}) {dedup_clause}"
            connection.sql(f"COPY ({query}) TO '{output_dir / table}.parquet'")
    return str(output_dir)


def _build_table_with_defaults(table: str, records: list[dict]) -> pa.Table:
    filled_rows = [
        {SERIAL_COLUMNS.get(table): n, **COLUMN_DEFAULTS.get(table, {}), **row}
        for n, row in enumerate(records, start=1)
    ]
    return pa.Table.from_pylist(filled_rows, _get_arrow_schema(table))


@cache
def _get_arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))


@cache
def calendar_rows() -> list[dict]:
    """Return date_dim rows for 2023 to 2029. Weeks start on Tuesday; New Year's Day and Christmas are holidays."""
    days = map(
        date.fromordinal,
        range(date(2023, 1, 1).toordinal(), date(2030, 1, 1).toordinal()),
    )
    return [
        {
            "d_date_sk": date_key(day),
            "d_date": day,
            "d_year": day.year,
            "d_moy": day.month,
            "d_week_seq": (day.toordinal() - 2) // 7,
            "d_holiday": "Y" if (day.month, day.day) in ((1, 1), (12, 25)) else "N",
        }
        for day in days
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    values = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(
        values,
        key=lambda row: [
            (v is None, round(v, 6) if isinstance(v, float) else v) for v in row
        ],
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
