"""Text classification with pretrained neural networks, loaded once per task and run in mini-batches."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.defaults import MAX_MODEL_TOKENS
from postlens.models.arrays import to_list_array

Predictor = Callable[[list[str]], np.ndarray]

# ONNX Runtime execution providers, in order of preference.
_PROVIDERS = ("CUDAExecutionProvider", "CPUExecutionProvider")
# The padding tokens of the RoBERTa and BERT families.
_PAD_TOKENS = ("<pad>", "[PAD]")


@dataclass(frozen=True)
class NetworkClassifier:
    """A text classifier. `load()` runs on an executor and returns a function mapping texts to per-class logits."""

    load: Callable[[], Predictor]
    batch_size: int

    def logits(self, inputs: DataFrame, classes: Sequence[str]) -> DataFrame:
        """Run inference on each text. `classes` must match the order of the model's outputs."""

        @F.arrow_udf("array<double>")
        def infer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            predict = self.load()
            for texts in batches:
                logits = np.empty((len(texts), len(classes)))
                # Each batch is padded to its longest text, so sort by length to minimize padding.
                length_order = np.argsort(pc.binary_length(texts), kind="stable")
                for start in range(0, len(texts), self.batch_size):
                    indices = length_order[start : start + self.batch_size]
                    logits[indices] = np.reshape(
                        predict(texts.take(indices).to_pylist()),
                        (len(indices), len(classes)),
                    )
                yield to_list_array(logits)

        logits_df = inputs.select("post_id", infer("text").alias("logits"))
        return logits_df.selectExpr(
            "post_id", *[f"logits[{i}] AS {name}" for i, name in enumerate(classes)]
        )


def onnx_classifier(
    spark: SparkSession,
    model_bytes: bytes,
    tokenizer_json: str,
    batch_size: int,
    max_tokens: int = MAX_MODEL_TOKENS,
) -> NetworkClassifier:
    """Build a sequence classifier from a serialized ONNX model (limited to 2 GB by the format) and its tokenizer.

    Inputs are truncated to `max_tokens`, the model's maximum sequence length. Executors need `onnxruntime` and
    `tokenizers`, and use a GPU if ONNX Runtime detects one.
    """
    model_broadcast = spark.sparkContext.broadcast((model_bytes, tokenizer_json))
    return NetworkClassifier(
        lambda: _load_onnx(*model_broadcast.value, max_tokens), batch_size
    )


def _load_onnx(model_bytes: bytes, tokenizer_json: str, max_tokens: int) -> Predictor:
    import onnxruntime
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.enable_truncation(max_tokens)
    pad_ids = (tokenizer.token_to_id(token) for token in _PAD_TOKENS)
    tokenizer.enable_padding(
        pad_id=next((pad_id for pad_id in pad_ids if pad_id is not None), 0)
    )

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = TaskContext.get().cpus()
    providers = [
        name for name in _PROVIDERS if name in onnxruntime.get_available_providers()
    ]
    session = onnxruntime.InferenceSession(model_bytes, options, providers)
    encoding_fields = {
        "input_ids": "ids",
        "attention_mask": "attention_mask",
        "token_type_ids": "type_ids",
    }
    input_fields = {
        node.name: encoding_fields[node.name] for node in session.get_inputs()
    }

    def predict(texts: list[str]) -> np.ndarray:
        encoded = tokenizer.encode_batch_fast(texts)
        feed = {
            name: np.array([getattr(row, field) for row in encoded], np.int64)
            for name, field in input_fields.items()
        }
        return session.run(None, feed)[0]

    return predict
