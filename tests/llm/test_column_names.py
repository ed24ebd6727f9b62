"""Operators that keep whole rows also keep columns named like their own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.decontaminate import drop_contaminated
from ledgerloom.llm.mixing import mix_documents
from ledgerloom.llm.outlier_rules import keep_good_documents
from ledgerloom.llm.secret_scan import redact_secrets
from ledgerloom.llm.simhash import keep_one_per_group

NAMES = ["row_hash", "mark_id", "bad_id", "read_id", "copies", "fingerprint", "grp", "block", "tokens", "weight"]


@pytest.mark.parametrize("stage", [keep_good_documents, keep_one_per_group, redact_secrets, mix_documents, drop_contaminated])
def test_extra_columns_pass_through(spark, table, prose, stage):
    rows = [(i, prose(i, 120)) for i in range(12)] + [(3, prose(3, 120))]
    docs = table(rows).withColumns({c: F.lit(f"own {c}") for c in NAMES})
    if stage is redact_secrets:
        kept = stage(docs)
    elif stage is drop_contaminated:
        kept = stage(docs, spark.createDataFrame([(1, prose(5, 20))], "item_id long, text string"))
    else:
        kept = stage(spark, docs)
    assert kept.columns[: len(docs.columns)] == docs.columns
    found = kept.collect()
    assert found and all(r[c] == f"own {c}" for r in found for c in NAMES)
