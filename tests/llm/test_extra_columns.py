"""Steps that return documents keep columns of any name as they were."""

import pytest
from pyspark.sql import functions as F

from tokenmill.llm.langid import keep_identified
from tokenmill.llm.mixing import mix_sources
from tokenmill.llm.near_dedup import drop_near_duplicates
from tokenmill.llm.secret_scan import mask_secrets

NAMES = ["place", "slope", "size", "target", "secrets", "positions", "source_size", "row", "_row", "at", "_order", "_at",
         "score", "lang_pred", "bits", "word", "component_id"]


@pytest.mark.parametrize("step", [keep_identified, drop_near_duplicates, mask_secrets, mix_sources])
def test_columns_stay(documents, step):
    docs = documents([(i, f"text number {i} of a few different ones") for i in range(12)])
    wide = docs.select("*", *[F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in NAMES])
    got = step(wide)
    assert got.columns == wide.columns
    rows = got.collect()
    assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in NAMES)
