"""List the PDF files in a directory tree as a DataFrame of paths."""

from pyspark.sql import DataFrame, SparkSession

from walletlens.functions.frames import select_exprs
from walletlens.session import default_settings
from walletlens.sources.files import Location


def list_pdf_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relative ``doc_path`` and ``size_bytes`` of every PDF under ``folder``, without opening the files.

    Spark skips hidden names that start with ``_`` or ``.``, such as the ``_extracted`` working directory.
    """
    # Cap listing parallelism: a document library has many small directories, and by default each gets its own task.
    listing_parallelism = str(2 * spark.sparkContext.defaultParallelism)
    with default_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
        },
    ):
        files_df = spark.read.load(
            folder,
            "binaryFile",
            recursiveFileLookup=True,
            pathGlobFilter="*.[pP][dD][fF]",
        )
    relative_path_expr = (
        f"substring(path, {len(Location(spark, folder).qualified()) + 2})"
    )
    return select_exprs(files_df, doc_path=relative_path_expr, size_bytes="length")
