"""Reports compared with the same question asked in SQL, over the Silver tables in DuckDB."""

from pathlib import Path

import duckdb
import pytest

import ledgerloom.plans
from ledgerloom.plans import queries
from ledgerloom.plans.layers import Layers

STATEMENTS = sorted((Path(ledgerloom.plans.__file__).parent / "sql").glob("*.sql"))


@pytest.fixture(scope="module")
def silver(spark, data_dir, tmp_path_factory):
    layers, folder = Layers(spark, f"{data_dir}/odd"), tmp_path_factory.mktemp("silver")
    with duckdb.connect() as db:
        db.execute("SET timezone = 'UTC'")
        for name in ("silver_sales", "silver_customers", "silver_pricing"):
            getattr(layers, name).write.parquet(f"{folder}/{name}")
            db.execute(f"CREATE VIEW {name} AS FROM read_parquet('{folder}/{name}/*.parquet')")
        yield db


@pytest.mark.parametrize("statement", STATEMENTS, ids=lambda path: path.stem)
def test_report_equals_sql(spark, data_dir, silver, tmp_path, statement):
    result = getattr(queries, statement.stem)(spark, f"{data_dir}/odd")
    result.write.parquet(f"{tmp_path}/result")
    got, want = f"FROM read_parquet('{tmp_path}/result/*.parquet')", f"FROM ({statement.read_text()})"
    assert silver.execute(f"SELECT count(*) {want}").fetchone()[0] > 0
    assert silver.execute(f"({got}) EXCEPT ALL ({want})").fetchall() == []
    assert silver.execute(f"({want}) EXCEPT ALL ({got})").fetchall() == []
