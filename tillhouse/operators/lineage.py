"""Checkpointing of intermediate results so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import Folder

Store = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The scratch folder that all executors reach, which `spark.checkpoint.dir` names.

    Only a session that runs on one machine may leave the setting out.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, truncating the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet, so Spark has accurate size statistics when planning joins.

    Use this for a join side that may be small, so Spark can plan a broadcast up front rather than
    after shuffling the large side. Also prefer it to `materialize` for iterative self-joins, where
    the size estimates inherited by checkpoints would compound.
    """
    return _materialise_as_parquet(get_checkpoint_dir(rows.sparkSession), rows)


@contextmanager
def scratch_space(spark: SparkSession, **options: str) -> Iterator[Store]:
    """Yield a function like `scratch_table` whose tables are deleted when the context exits.

    `options` are passed to the Parquet writer.
    """
    with Folder(spark, get_checkpoint_dir(spark)).temporary_child() as temp_dir:
        yield lambda rows: _materialise_as_parquet(temp_dir, rows, **options)


def _materialise_as_parquet(parent: str, rows: DataFrame, **options: str) -> DataFrame:
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
