"""Builders for small test inputs. All companies, figures and texts in the tests are synthetic."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from walletlens.sources.schemas import SCHEMAS, to_ddl

_BASE_LEDGER_ROW = {
    "entity_id": "E1",
    "entity_name": "Acme",
    "sector": "retail",
    "date": date(2025, 8, 1),
}


def make_payment(**overrides: object) -> dict:
    """Build a valid transactional ledger row."""
    defaults = {
        "leg_type": "collections",
        "direction": "inbound",
        "amount_zar": 10.0,
        "currency": "ZAR",
        "channel": "EFT",
    }
    return {"transaction_id": "T1", **_BASE_LEDGER_ROW, **defaults, **overrides}


def make_instrument(**overrides: object) -> dict:
    """Build a valid trade ledger row."""
    defaults = {
        "instrument_type": "letters_of_credit",
        "direction": "export",
        "tenor_days": 30,
        "status": "active",
    }
    return {
        "instrument_id": "I1",
        **_BASE_LEDGER_ROW,
        **defaults,
        "value_zar": 10.0,
        **overrides,
    }


def make_transfer(**overrides: object) -> dict:
    """Build a valid cross-border ledger row."""
    defaults = {
        "direction": "inbound",
        "value_zar": 10.0,
        "counterparty_country": "Kenya",
        "corridor_type": "trade",
    }
    return {"transaction_id": "X1", **_BASE_LEDGER_ROW, **defaults, **overrides}


def make_figure_record(record_no: int = 1, **overrides: object) -> dict:
    """Build a financial figures record for a company whose canonical key equals its name."""
    defaults = {
        "canonical": "Acme",
        "fiscal_year": 2026,
        "currency": "ZAR",
        "fiscal_year_end": "30 June 2026",
    }
    return {"record_no": record_no, **defaults, **overrides}


RATES = [
    {"currency": "ZAR", "rate_to_zar": 1.0, "rate_date": date(2026, 7, 1)},
    {"currency": "USD", "rate_to_zar": 20.0, "rate_date": date(2026, 7, 1)},
]


def _to_arrow_table(schema_ddl: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist(
        [r if isinstance(r, Mapping) else dict(zip(schema.names, r)) for r in rows],
        schema,
    )


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling omitted values with null."""
    return spark.createDataFrame(_to_arrow_table(schema_ddl, rows))


def table(
    spark: SparkSession, name: str, rows: Iterable[Mapping | Sequence] = ()
) -> DataFrame:
    """Create a DataFrame with the declared schema of the named input table."""
    return create_df(spark, to_ddl(SCHEMAS[name]), rows)


def write_inputs(folder: Path, **inputs: Iterable[Mapping | Sequence]) -> str:
    """Append one Parquet file to each named input table in a source directory and return the directory path."""
    for name, rows in inputs.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and then rename it, so a running stream never reads a partial file.
        parquet.write_table(
            _to_arrow_table(to_ddl(SCHEMAS[name]), rows), table_dir / "_landing"
        )
        (table_dir / "_landing").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all) as sorted tuples, nulls first, or as scalars if one column is given."""
    rows = [tuple(row) for row in df.selectExpr(*(columns or ["*"])).collect()]
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def read_part_files(folder: str | Path) -> str:
    """Return the concatenated text of all part files under a directory, in path order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(folder).rglob("part-*"))
    )
