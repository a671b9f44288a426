"""Sentiment model backed by a pretrained transformer classifier that the user has exported to ONNX.

Requires the optional packages onnxruntime and tokenizers on the executors.
"""

import json
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tapeloom.functions.text import null_to_empty
from tapeloom.sources.folders import glob_paths, read_file


class PretrainedModel:
    """The model in `folder`, which holds model.onnx and tokenizer.json where every executor can read them.

    The label order comes from `id2label` in the folder's config.json, unless `labels` states it. It is never
    guessed, since published financial models order their classes in different ways.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        labels: Sequence[str] | None = None,
        max_tokens: int = 512,
        batch_size: int = 64,
    ):
        paths = glob_paths(spark, f"{folder}/{{model.onnx,tokenizer.json}}")
        if len(paths) < 2:
            raise FileNotFoundError(f"{folder} must hold model.onnx and tokenizer.json")
        self.folder = paths[0].rpartition("/")[0]
        self.labels = tuple(
            labels or label_order(read_file(f"{self.folder}/config.json"))
        )
        self.max_tokens = max_tokens
        self.batch_size = batch_size

    def with_logits(self, df: DataFrame) -> DataFrame:
        """Add a `logits` column. Each Python worker loads the model once and caches it across tasks."""
        make_predict_fn = partial(
            _load_predictor, self.folder, self.max_tokens, self.batch_size
        )
        predict = predict_batch_udf(
            make_predict_fn,
            return_type=ArrayType(DoubleType()),
            batch_size=32 * self.batch_size,
        )
        return df.withColumn("logits", predict(null_to_empty(F.col("title"))))


def label_order(config: bytes) -> list[str]:
    """Return the capitalised class labels from a model's config.json, in logit order."""
    id2label = json.loads(config)["id2label"]
    return [id2label[index].capitalize() for index in sorted(id2label, key=int)]


def predict_logits(
    session, tokenizer, batch_size: int, titles: np.ndarray
) -> np.ndarray:
    """Run ONNX inference on `titles`, batching by token length to minimise padding."""
    encodings = tokenizer.encode_batch(titles.tolist())
    length_order = np.argsort([len(encoding) for encoding in encodings], kind="stable")
    input_names = [model_input.name for model_input in session.get_inputs()]
    logits = []
    for start in range(0, len(titles), batch_size):
        tensors = _pad_encodings(
            [encodings[index] for index in length_order[start : start + batch_size]]
        )
        logits.append(
            session.run(None, {name: tensors[name] for name in input_names})[0]
        )
    return np.concatenate(logits)[np.argsort(length_order)].astype(np.float64)


def _pad_encodings(encodings: list) -> dict[str, np.ndarray]:
    ids = np.zeros((len(encodings), max(1, *map(len, encodings))), np.int64)
    mask = np.zeros_like(ids)
    for row, encoding in enumerate(encodings):
        ids[row, : len(encoding)] = encoding.ids
        mask[row, : len(encoding)] = 1
    return {
        "input_ids": ids,
        "attention_mask": mask,
        "token_type_ids": np.zeros_like(ids),
    }


def _load_predictor(
    folder: str, max_tokens: int, batch_size: int
) -> Callable[[np.ndarray], np.ndarray]:
    import onnxruntime
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(read_file(f"{folder}/tokenizer.json"))
    tokenizer.no_padding()
    tokenizer.enable_truncation(max_tokens)
    options = onnxruntime.SessionOptions()
    # Use a single thread because Spark already runs one task per core.
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        read_file(f"{folder}/model.onnx"), options, ["CPUExecutionProvider"]
    )
    return partial(predict_logits, session, tokenizer, batch_size)
