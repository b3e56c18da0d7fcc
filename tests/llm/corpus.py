"""Small test corpora and reference implementations. All text is synthetic."""

import os
import random
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "naïve Café — ΣΟΦΟΣ İstanbul 日本語\u00a0テキスト 👩‍👩‍👧 e\u0301 \x00 nul",
    "it's  spaced\n\n out ,  isn't it?\r\n<|endoftext|> 12345.",
    "x" * 30_000,
    "again " * 3_000,
]


def make_random_text(seed: int, n_words: int) -> str:
    """Generate random words. Texts with different seeds share no word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def perturb_text(text: str, interval: int) -> str:
    """Edit one word per `interval` words, cycling through substitution, deletion and insertion."""
    words = text.split()
    for edit_index, position in enumerate(
        range(interval, len(words) - interval // 2, interval)
    ):
        words[position] = (f"new{position}", "", f"{words[position]} extra")[
            edit_index % 3
        ]
    return " ".join(" ".join(words).split())


def documents(spark, rows, **extra_columns: str):
    """Build a DataFrame from `(doc_id, text)` tuples or auto-numbered texts, with constant extra columns."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    columns = {
        **{
            name: pa.array([value] * len(rows), pa.string())
            for name, value in extra_columns.items()
        },
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def read_table_rows(directory: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{directory}/{table_name}.parquet").to_pylist()


@cache
def _tokenizer(name: str, plain_specials: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = plain_specials
    return tokenizer


def reference_token_ids(
    name: str, text: str | None, plain_specials: bool = False
) -> list[int]:
    """Return the token IDs from encoding the full text directly with the `tokenizers` library."""
    return (
        _tokenizer(name, plain_specials)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component using simple union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
