"""Each job with reference SQL agrees with it, row for row, on the sample tables."""

from __future__ import annotations

import pytest

from ledgerloom import jobs
from oracle import SQL_DIR, compare

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    root = data_dir / folder
    if not root.exists():
        pytest.skip(f"{root} not present")
    sql = (SQL_DIR / f"{name}.sql").read_text()
    df = getattr(jobs, name)(spark, str(root))
    assert compare(df, str(root), sql) == []
