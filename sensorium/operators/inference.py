"""Running a user-supplied model over a table, on the executors.

``model_factory`` is a picklable callable that returns a model; it is called once
per partition, so a model is loaded once per task, not once per row. The model
maps one request (text, bytes or a dict of fields) to its answer text. A failing
call becomes an ``error`` value on its row and never stops the job; answers are
then parsed and checked by native expressions (see ``operators.answers``).

Concurrency is bounded by the number of partitions of the input. For large
media, keep Arrow batches small with the session setting
``spark.sql.execution.arrow.maxRecordsPerBatch`` so a batch fits in executor memory.
Model calls are not exactly-once under task retries: persist the answers before
acting on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

Model = Callable[[object], str]


def infer(
    df: DataFrame,
    model_factory: Callable[[], Model],
    request_col: str,
    keep: Sequence[str],
    answer_col: str = "raw",
    error_col: str = "error",
    failed_col: str | None = None,
) -> DataFrame:
    """``keep`` columns plus the model's answer and the call error of each row.

    ``failed_col`` holds the error of an earlier call that should have made the request. Such a row is not sent to the
    model; it keeps that error, so that every input row has one outcome.
    """
    schema = StructType([df.schema[c] for c in keep] + [StructField(answer_col, StringType()), StructField(error_col, StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for pdf in batches:
            answers, errors = [], []
            earlier = pdf[failed_col] if failed_col else [None] * len(pdf)
            for request, failed in zip(pdf[request_col], earlier, strict=True):
                if failed is not None:
                    answers.append(None)
                    errors.append(failed)
                    continue
                try:
                    answers.append(model(request))
                    errors.append(None)
                except Exception as exc:
                    answers.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            out = pdf[list(keep)].copy()
            out[answer_col] = answers
            out[error_col] = errors
            yield out

    needed = [*keep, request_col, *([failed_col] if failed_col else [])]
    return df.select(*dict.fromkeys(needed)).mapInPandas(run, schema)
