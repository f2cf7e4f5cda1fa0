"""Keeping Gold current while raw company and partner rows keep arriving.

Raw rows of both kinds are read as one stream (a union of two file streams).
Each micro-batch adds its newest row per key to the state; the current row
of a key is the one that wins by the Silver rule among all added ones (the
greatest month, so a late row of an older month never replaces a newer one, and
partner keys are never removed).  Then the Gold rows of the companies that the
batch touched are computed and added to Gold, where the newest row of a company
counts.  No batch writes state or Gold of other companies, except when parts are merged.

Restarts: the stream's offsets live in its checkpoint; state and Gold lie in
the shared folder.  A batch replayed after a stop adds rows that the state
holds already, which changes no winner, so the result is the same.  A marker
per finished batch lets a replay skip work.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro import session as S
from quadro.operators.metrics import company_partner_metrics
from quadro.operators.state import COMPANIES, PARTNERS, Entity, cleaned_rows, latest_rows
from quadro.operators.upsert import dedup_by_key
from quadro.schemas import COMPANY_COLUMNS, LOAD_MONTH, LOAD_TIME, PARTNER_COLUMNS
from quadro.sources.storage import input_files
from quadro.streaming.parts import BatchParts

#: Column of the batch that computed a Gold row.
BATCH = "__batch"


def raw_stream(spark: SparkSession, folder: str, glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw rows arriving as Parquet files matching ``glob`` in ``folder``."""
    reader = spark.readStream.format("parquet").option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    schema = spark.read.format("parquet").option("pathGlobFilter", glob).load(folder).schema
    return reader.schema(schema).load(folder)


def tagged_union(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """One stream of both kinds: each row carries its kind and its fields in a struct of that kind."""
    c = companies.select(
        F.lit("companies").alias("kind"),
        F.struct(*COMPANY_COLUMNS).alias("company"),
        F.lit(None).cast(partners.select(F.struct(*PARTNER_COLUMNS)).schema[0].dataType).alias("partner"),
        LOAD_TIME,
        LOAD_MONTH,
    )
    p = partners.select(
        F.lit("partners").alias("kind"),
        F.lit(None).cast(companies.select(F.struct(*COMPANY_COLUMNS)).schema[0].dataType).alias("company"),
        F.struct(*PARTNER_COLUMNS).alias("partner"),
        LOAD_TIME,
        LOAD_MONTH,
    )
    return c.unionByName(p)


def _rows_of(batch: DataFrame, entity: Entity) -> DataFrame:
    field = "company" if entity is COMPANIES else "partner"
    rows = batch.where(F.col("kind") == entity.name).select(f"{field}.*", LOAD_TIME, LOAD_MONTH)
    return cleaned_rows(rows, entity)


def _newest_metrics(rows: DataFrame) -> DataFrame:
    return dedup_by_key(rows, ["cnpj"], [F.col(BATCH).desc()])


class GoldRefresher:
    """The ``foreachBatch`` function: folds a batch into state and refreshes the touched Gold rows."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.state = {e.name: BatchParts(f"{self.root}/state/{e.name}", partial(latest_rows, entity=e)) for e in (COMPANIES, PARTNERS)}
        self.metrics = BatchParts(f"{self.root}/gold", _newest_metrics)

    def gold(self, spark: SparkSession) -> DataFrame:
        """Gold as of the newest finished batch."""
        rows = self.metrics.read(spark)
        if rows is None:
            raise FileNotFoundError(f"no batch has reached {self.root} yet")
        return rows.drop(BATCH)

    def _done_marker(self, batch_id: int) -> str:
        return f"{self.root}/_batches/batch={batch_id}.done"

    def _fold(self, entity: Entity, batch: DataFrame, batch_id: int, touched: DataFrame) -> DataFrame:
        """Add the batch's newest row per key to the state; returns the current rows of the touched companies."""
        state = self.state[entity.name]
        state.add(latest_rows(_rows_of(batch, entity), entity), batch_id)
        stored = state.rows(batch.sparkSession)
        return latest_rows(stored.join(touched, stored["cnpj"].eqNullSafe(touched["cnpj"]), "left_semi"), entity)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if S.path_exists(spark, self._done_marker(batch_id)):
            return
        batch = batch.persist()
        try:
            touched = (
                batch.select(F.coalesce(F.col("company.cnpj"), F.col("partner.cnpj")).alias("raw"))
                .select(F.when(F.trim(F.col("raw"), F.lit(" ")) != "", F.trim(F.col("raw"), F.lit(" "))).alias("cnpj"))
                .distinct()
            )
            companies = self._fold(COMPANIES, batch, batch_id, touched)
            partners = self._fold(PARTNERS, batch, batch_id, touched)
            fresh = company_partner_metrics(companies, partners)
            self.metrics.add(fresh.withColumn(BATCH, F.lit(batch_id).cast("long")), batch_id)
            for table in (*self.state.values(), self.metrics):
                table.merge(spark, batch_id)
            S.write_marker(spark, self._done_marker(batch_id), "")
        finally:
            batch.unpersist()


def start_refresh(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Start the stream that folds arriving rows into the state and refreshes Gold."""
    writer = stream.writeStream.foreachBatch(GoldRefresher(root)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def streaming_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both raw tables through the state into Gold until caught up; returns Gold."""
    run = S.new_run_dir(spark, "streaming-gold")
    stream = tagged_union(*(raw_stream(spark, *input_files(spark, data_dir, name)) for name in ("companies_raw", "partners_raw")))
    query = start_refresh(stream, f"{run}/tables", f"{run}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return GoldRefresher(f"{run}/tables").gold(spark)



