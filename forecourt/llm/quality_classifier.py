"""Document quality classifier: an additive model over surface features of the full text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from forecourt.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from forecourt.llm.sampling import bounded_sample
from forecourt.llm.tasks import (
    map_slices,
    prepare_tasks,
    slice_batches,
    select_texts,
    sanitize_text,
)
from forecourt.llm.text_features import FEATURES, extract_text_features
from forecourt.workspace import checkpoint

MAX_TRAINING_ROWS = 50_000
ACCEPTANCE_THRESHOLD = 0.5


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
    seed: int = 0,
) -> AdditiveModel:
    """Train a model to predict ``labels.quality`` from ``docs.text``.

    ``doc_id`` is the join key, not a feature. The model is fitted on features extracted from a
    deterministic sample of at most ``max_training_rows`` labelled documents. No text is shuffled.

    Labels other than 0 and 1, rows with a null ``doc_id`` and unmatched rows are dropped. Rows are
    deduplicated and null text is treated as empty. If there are no labelled documents, every score
    is 0.5. Other columns are ignored.
    """

    def featurize(batch: pa.RecordBatch) -> dict:
        features = dict(zip(FEATURES, extract_text_features(batch["text"]).T))
        return {"doc_id": batch["doc_id"], "quality": batch["quality"], **features}

    valid_labels = labels.select("doc_id", "quality").filter(col("quality").isin(0, 1))
    matched_labels = checkpoint(
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi").distinct()
    )
    sampled_labels = broadcast(bounded_sample(matched_labels, max_training_rows, seed))
    schema = ", ".join(
        ["doc_id long, quality int", *(f"{name} double" for name in FEATURES)]
    )
    examples = map_slices(
        select_texts(docs).join(sampled_labels, "doc_id"), featurize, schema
    ).distinct()

    # Reapply the row limit, which a doc_id with many distinct texts could otherwise exceed.
    sample = (
        examples.orderBy(xxhash64(*examples.columns)).limit(max_training_rows).toArrow()
    )
    feature_matrix = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    return fit_additive_model(feature_matrix, sample["quality"].to_numpy(), boosting)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 if score >= 0.5) columns.

    The score depends only on the full ``text``, with null treated as empty. No shuffle is needed.
    Duplicate rows are preserved, empty input gives empty output, and existing ``score`` and
    ``predicted`` columns are overwritten.
    """
    prepare_tasks(docs.sparkSession)

    @arrow_udf("double")
    def predict_probability(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            pa.record_batch({"text": texts}) for texts in text_batches
        ):
            yield pa.array(model.probabilities(extract_text_features(batch["text"])))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    scored = docs.withColumn(
        "score", predict_probability.asNondeterministic()(sanitize_text())
    )
    return scored.withColumn(
        "predicted", (col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
    )
