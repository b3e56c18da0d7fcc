"""Compute the changes needed to upsert a batch into a table keyed by `post_id`."""

from collections.abc import Collection

from pyspark.sql import DataFrame


def compute_upsert_changes(
    target: DataFrame, batch: DataFrame, update_columns: Collection[str] | None = None
) -> DataFrame:
    """Return the rows to upsert, with `change` set to 'insert' for new posts and 'update' for existing ones.

    Updates take `update_columns` (all columns by default) from the batch, including nulls, and preserve the
    existing values of the rest. Only the key and the preserved columns are read from `target`.
    """
    preserved_columns = [
        name
        for name in batch.columns
        if update_columns is not None and name not in ("post_id", *update_columns)
    ]
    existing = target.selectExpr(
        "post_id",
        "true AS is_stored",
        *[f"{name} AS stored_{name}" for name in preserved_columns],
    )
    return batch.join(existing, "post_id", "left").selectExpr(
        *[
            (
                f"if(is_stored, stored_{name}, {name}) AS {name}"
                if name in preserved_columns
                else name
            )
            for name in batch.columns
        ],
        "if(is_stored, 'update', 'insert') AS change",
    )
