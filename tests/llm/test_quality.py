from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import settings

from kilohour.llm.jobs import quality_report
from kilohour.llm.quality import fit_quality_model, score_quality
from kilohour.sources.inputs import read_with_inferred_schema


def test_quality_model_is_accurate_and_calibrated_on_holdout_set(spark, medium_dir):
    docs, labels = (
        read_with_inferred_schema(spark, medium_dir, name)
        for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.where("doc_id % 2 = 0"))
    holdout = score_quality(
        docs.join(labels.where("doc_id % 2 = 1"), "doc_id"), model
    ).toPandas()
    is_high_quality = holdout["quality"] == 1
    assert holdout["kept"][is_high_quality & ~holdout["base_failed"]].mean() > 0.98
    assert holdout["kept"][~is_high_quality].mean() < 0.1
    assert abs(holdout["quality_score"].mean() - is_high_quality.mean()) < 0.04
    assert np.mean((holdout["quality_score"] - is_high_quality) ** 2) < 0.03
