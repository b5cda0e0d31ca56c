"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyfleet.sources.storage import Folder

# IDs and paths are mostly random strings over a small alphabet, which Snappy compresses poorly.
COMPACT_CODEC = "zstd"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyfleet-"))
    return sc.getCheckpointDir()


def write_and_reread(
    rows: DataFrame, path: str, spark: SparkSession, codec: str | None = None
) -> DataFrame:
    """Write the rows to a new Parquet directory and read them back."""
    rows.write.parquet(path, compression=codec)
    return spark.read.schema(rows.schema).parquet(path)


class Scratch(Folder):
    """A private temporary directory for materializing DataFrames that a job reuses.

    Materializing computes the rows once, truncates their lineage and gives Spark size statistics
    for choosing a join strategy. The directory is deleted at the end of a `with` block, or
    otherwise on application exit. `codec` defaults to the session's compression setting.
    """

    def __init__(self, spark: SparkSession, codec: str | None = None):
        super().__init__(
            spark,
            f"{get_checkpoint_dir(spark).rstrip('/')}/tallyfleet-{uuid.uuid4().hex}",
        )
        self._spark = spark
        self._codec = codec
        self._own_folder = self._hadoop_path(self.path)
        self._files.mkdirs(self._own_folder)
        self._files.deleteOnExit(self._own_folder)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Eagerly materialize the rows as Parquet and read them back."""
        return write_and_reread(
            rows, self.child(uuid.uuid4().hex), self._spark, self._codec
        )

    def keep_and_measure(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like `keep`, but also return aggregate metrics collected in the same pass."""
        observation = Observation()
        metric_exprs = (metric.alias(name) for name, metric in metrics.items())
        return self.keep(rows.observe(observation, *metric_exprs)), observation.get

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._files.cancelDeleteOnExit(self._own_folder)
        self._files.delete(self._own_folder, True)
