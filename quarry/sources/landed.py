"""Landed product batches: JSON files under one folder per run date.

Layout: ``<root>/run_date=YYYY-MM-DD/...``.  A crawl run lands its products as JSON Lines
in ``<root>/run_date=D/run_id=R/``; other writers may drop files of either layout (one JSON
array per file, or one object per line) anywhere below a date folder.  The layout cannot
be guessed safely (reading JSON Lines as multi-line keeps only the first record), so the
caller names it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarry.operators.paging import product_id

# Declared schema of a landed product record; ids and prices are read as text so quoted numbers survive.
LANDED_RECORD_SCHEMA = (
    "landed_at timestamp, batch_file string, id string, name string, "
    "price struct<current:struct<value:string,text:string>,previous:struct<value:string,text:string>,currency:string>, "
    "colour string, brandName string, isSellingFast boolean, "
    "facetGroupings array<struct<type:string,value:string>>, categoryId bigint, categoryName string"
)
LANDED_COLUMNS = [
    "run_date", "landed_at", "batch_file", "id", "name", "price", "colour", "brandName", "isSellingFast",
    "facetGroupings", "categoryId", "categoryName",
]


def date_folder(root: str, run_date: str) -> str:
    return f"{root.rstrip('/')}/run_date={run_date}"


def archive_landed(spark: SparkSession, root: str, archive: str) -> DataFrame:
    """Gather every day's JSON array files below ``root`` into one typed table, partitioned by day.

    Records that are equal in all columns become one row with their number in ``copies``.
    Nothing is cleaned, and archiving again gives the same table.
    """
    schema = f"run_date date, {LANDED_RECORD_SCHEMA}"
    files = spark.read.schema(schema).option("multiLine", "true").json(root)
    records = files.withColumn("id", product_id(F.col("id"))).select(*LANDED_COLUMNS)
    table = records.groupBy(*LANDED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    # A day's rows are brought together first, in parts of even size: otherwise every task writes a file for every day.
    table.hint("rebalance", "run_date").write.mode("overwrite").partitionBy("run_date").parquet(archive)
    return spark.read.schema(table.schema).parquet(archive).select(*table.columns)


def _typed(records: DataFrame, run_date: str | None) -> DataFrame:
    day = F.to_date(F.lit(run_date)).alias("run_date")
    return records.withColumn("id", product_id(F.col("id"))).select(day, *LANDED_COLUMNS[1:])


def _empty(spark: SparkSession) -> DataFrame:
    return _typed(spark.createDataFrame([], LANDED_RECORD_SCHEMA), None)


def scan_landed_json(spark: SparkSession, root: str, run_date: str, multi_line: bool = False) -> DataFrame:
    """Every landed record of one day, read with the declared schema.

    ``multi_line=True`` reads files that each hold one JSON array; ``False`` reads JSON
    Lines.  A day without a folder, or with an empty one, gives zero rows.
    """
    reader = (
        spark.read.schema(LANDED_RECORD_SCHEMA)
        .option("multiLine", str(multi_line).lower())
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", "true")
    )
    try:
        records = reader.json(date_folder(root, run_date))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return _empty(spark)
        raise
    return _typed(records, run_date)


# A JSON value that is no object or array.
SCALAR = r'(?:"(?:[^"\\]|\\.)*+"|[^\s,{}\[\]"]+)'


def _without_key(element: Column, key: str) -> Column:
    """The object's text without this key, if the text names it once and with a plain value."""
    entry = rf'"{key}"\s*:\s*{SCALAR}'
    single = (F.regexp_count(element, F.lit(rf'"{key}"\s*:')) == 1) & F.get_json_object(element, f"$.{key}").isNotNull()
    return F.when(single, F.regexp_replace(element, rf",\s*{entry}(?=\s*\}})|{entry}\s*,?", "")).otherwise(element)


def stamped_element(element: Column, category_id: Column, category_name: Column) -> Column:
    """The product JSON as received, with ``categoryId`` and ``categoryName`` set to the request's values.

    The two keys are added at the end of the element's own text, so repeated keys and the
    spelling of numbers stay.  Keys of these names that the element brings are taken out; where
    that can't be done on the text, the added ones come later and win.  An element that is no
    object (a JSON null, say) becomes an object with the two keys alone, so every element stays
    one record.
    """
    # Line breaks can only stand between JSON tokens, and each record has to be one line.
    text = F.trim(F.regexp_replace(element, r"[\r\n]+", " "))
    own = F.rtrim(_without_key(_without_key(text, "categoryId"), "categoryName"))
    open_ = F.rtrim(own.substr(F.lit(1), F.length(own) - 1))
    stamp = F.to_json(
        F.struct(category_id.alias("categoryId"), category_name.alias("categoryName")),
        {"ignoreNullFields": "false"},
    )
    return F.when(~text.startswith("{") | text.isNull() | (open_ == "{"), stamp).otherwise(
        F.concat(open_, F.lit(","), stamp.substr(2, 1 << 30)))


def land_runs(batches: DataFrame, root: str) -> None:
    """Write the product elements of many runs, each into its own folder as ``land_batch`` has it.

    ``batches`` holds ``run_date`` and ``run_id`` besides the columns of a single batch.
    """
    line = stamped_element(F.col("element"), F.col("category_id"), F.col("category_name"))
    batches.select("run_date", "run_id", line.alias("value")).write.mode("overwrite").partitionBy("run_date", "run_id").text(root)


def land_batch(batch: DataFrame, root: str, run_date: str, run_id: int) -> DataFrame:
    """Write one run's product elements as JSON Lines under its date folder; return them read back.

    ``batch`` holds ``element`` (raw JSON), ``category_id`` and ``category_name``.  The run
    owns ``run_date=D/run_id=R``: landing the run again replaces its own files and leaves
    other runs of the day alone, so a retried landing never doubles rows.
    """
    line = stamped_element(F.col("element"), F.col("category_id"), F.col("category_name"))
    folder = f"{date_folder(root, run_date)}/run_id={run_id}"
    batch.select(line.alias("value")).write.mode("overwrite").text(folder)
    return (
        batch.sparkSession.read.schema("id string, name string, categoryId bigint, categoryName string")
        .json(folder)
        .select(F.to_date(F.lit(run_date)).alias("run_date"), product_id(F.col("id")).alias("id"), "name",
                "categoryId", "categoryName")
    )
