"""Every query with reference SQL gives the same rows as DuckDB over the same tables."""

import importlib
import pkgutil
from pathlib import Path

import pytest

import tesserae
from compare import diff, duck, same, spark_rows, sql_rows

PACKAGE = Path(tesserae.__file__).parent
SQL = {p.stem: p for p in sorted(PACKAGE.glob("**/sql/*.sql"))}


def _function(name: str, sql_path: Path):
    package = ".".join(sql_path.parent.parent.relative_to(PACKAGE.parent).parts)
    pkg = importlib.import_module(package)
    modules = [pkg] + [importlib.import_module(f"{package}.{m.name}") for m in pkgutil.iter_modules(pkg.__path__)]
    for module in modules:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.001"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    root = str(data_dir / scale)
    fn = _function(name, SQL[name])
    got = spark_rows(fn(spark, root))
    want = sql_rows(duck(root), SQL[name].read_text())
    assert same(got, want), diff(got, want)
