"""Product price changes: atomic batches and concurrent change sets.

A batch is a set of change rows ``(batch_id, productid, kind, amount)``:
``raise_percent`` raises the price by ``amount`` percent with cent
truncation, ``set_price`` sets it to ``amount``. Batches apply in id order; a
batch that would produce any negative price is rejected whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.versioning import (attach_changes, decide_batches, price_intervals, prices_after,
                                          resolve_concurrent)
from waybill.sources.writes import write_output


def _batch_ids(changes: DataFrame) -> list[int]:
    """The distinct batch ids, in order; one value per batch reaches the driver."""
    return sorted(r[0] for r in changes.select(F.col("batch_id").cast("int")).distinct().collect())


def apply_price_batches(products: DataFrame, changes: DataFrame, out_dir: str) -> DataFrame:
    """Apply price batches in order, each validated before it takes effect.

    Writes ``out_dir/rejected_batches`` (batch_id, reason) and, after every
    batch is decided, ``out_dir/products`` with the new prices and the
    ``last_batch`` that changed each row (0 if none). Returns
    ``(productid, unitprice, last_batch)`` read back from storage.
    """
    spark = products.sparkSession
    staged = attach_changes(products, changes, "productid")
    decision = decide_batches(staged, "unitprice", _batch_ids(changes))
    write_output(spark.createDataFrame(decision.rejected, "batch_id int, reason string"),
                 os.path.join(out_dir, "rejected_batches"))
    new_prices = prices_after(staged, "productid", "unitprice", decision.accepted)
    table = products.drop("unitprice").join(new_prices, "productid").select(*products.columns, "last_batch")
    path = os.path.join(out_dir, "products")
    write_output(table, path)
    return spark.read.parquet(path).select("productid", "unitprice", "last_batch")


def price_state_as_of(products: DataFrame, changes: DataFrame, as_of_batch: int) -> DataFrame:
    """Prices as they stood after batch ``as_of_batch``, rejected batches ignored.

    ``(productid, unitprice, batch_id)``; ``batch_id`` is the latest accepted
    batch up to ``as_of_batch`` that touched the row, 0 if none. Acceptance
    of a batch depends only on the batches before it, so later batches play
    no part.
    """
    staged = attach_changes(products, changes, "productid")
    wanted = [b for b in _batch_ids(changes) if b <= as_of_batch]
    decision = decide_batches(staged, "unitprice", wanted)
    return prices_after(staged, "productid", "unitprice", decision.accepted, stamp="batch_id")


def price_history(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Every price of every product with the accepted batches between which it held."""
    staged = attach_changes(products, changes, "productid")
    return price_intervals(staged, "productid", "unitprice",
                           decide_batches(staged, "unitprice", _batch_ids(changes)).accepted)


def prices_at(history: DataFrame, batch: int) -> DataFrame:
    """The prices after ``batch``, read from the history without replaying any batch."""
    return history.where((F.col("valid_from") <= batch) & (F.col("valid_to").isNull() | (F.col("valid_to") > batch)))


def apply_concurrent_product_changes(products: DataFrame, earlier: DataFrame, later: DataFrame,
                                     out_dir: str) -> DataFrame:
    """Apply two concurrent change sets to products; the earlier wins on products both touch.

    Writes ``out_dir/products`` and ``out_dir/conflicts`` (productid and the
    losing change set). Returns the conflicting products as resolved:
    ``(productid, unitprice, productname)``.
    """
    spark = products.sparkSession
    table, conflicts = resolve_concurrent(products, earlier, later, ["productid"])
    write_output(table, os.path.join(out_dir, "products"))
    write_output(conflicts, os.path.join(out_dir, "conflicts"))
    stored = spark.read.parquet(os.path.join(out_dir, "products"))
    lost = spark.read.parquet(os.path.join(out_dir, "conflicts")).select("productid")
    return stored.join(lost, "productid", "left_semi").select("productid", "unitprice", "productname")
