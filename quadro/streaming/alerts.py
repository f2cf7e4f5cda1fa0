"""Alerts for companies that a load run makes a target, each given once.

Raw company and partner rows arrive as one stream in the order of their load
times.  Each batch adds two facts to the state: the newest month's size code
that a run brought for a company, and the first run that held a partner
document.  A run is judged once rows of a later run have arrived of both kinds,
or when the stream is finished, so half a run never gives an alert.

Restarts: state and alerts are written in parts named by their batch and by the
run up to which they hold.  A batch replayed after a stop writes the same parts
again, so no alert is lost or given twice.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadro import session as S
from quadro.functions import cleaning as C
from quadro.schemas import LOAD_MONTH, LOAD_TIME
from quadro.sources.storage import input_files
from quadro.streaming.gold import raw_stream, tagged_union

ALERT_SCHEMA = "cnpj string, alerted_at timestamp, qtde_socios bigint"


class TargetWatcher:
    """The ``foreachBatch`` function: keeps the state under ``root`` and adds alerts of the runs that are complete."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def alerts(self, spark: SparkSession) -> DataFrame:
        """All alerts so far, one per company: ``(cnpj, alerted_at, qtde_socios)``.

        A run judged by ``finish`` is judged again if the stream goes on, with the same result.
        """
        first = self._part(spark, "alerts", ALERT_SCHEMA).groupBy("cnpj").agg(F.min(F.struct("alerted_at", "qtde_socios")).alias("first"))
        return first.select("cnpj", "first.*")

    def _part(self, spark, name: str, schema: str, before: int | None = None) -> DataFrame:
        path = f"{self.root}/{name}"
        rows = spark.read.schema(f"{schema}, part bigint").parquet(path) if S.path_exists(spark, path) else spark.createDataFrame([], f"{schema}, part bigint")
        return (rows if before is None else rows.where(F.col("part") < before)).drop("part")

    def _sizes(self, spark, before=None) -> DataFrame:
        return self._part(spark, "sizes", "cnpj string, at timestamp, size struct<month:string,code:string>", before)

    def _documents(self, spark, before=None) -> DataFrame:
        return self._part(spark, "documents", "cnpj string, document string, at timestamp", before)

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/_batches/batch={batch_id}.json"

    def _progress(self, spark, batch_id: int) -> dict:
        """The newest load time seen of each kind, and the run up to which alerts are complete, in microseconds."""
        text = S.read_marker(spark, self._marker(batch_id)) if batch_id >= 0 else None
        return json.loads(text) if text else {"companies": 0, "partners": 0, "judged": 0}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if S.path_exists(spark, self._marker(batch_id)):
            return
        progress = self._progress(spark, batch_id - 1)
        companies = batch.where("kind = 'companies'").select(C.blank_to_null("company.cnpj").alias("cnpj"), F.col(LOAD_TIME).alias("at"), F.col(LOAD_MONTH).alias("month"), C.blank_to_null("company.cod_porte").alias("code"))
        sizes = companies.where("cnpj IS NOT NULL").groupBy("cnpj", "at").agg(F.max(F.struct("month", "code")).alias("size"))
        sizes.write.mode("overwrite").parquet(f"{self.root}/sizes/part={batch_id}")
        partners = batch.where("kind = 'partners'").select(C.blank_to_null("partner.cnpj").alias("cnpj"), C.clean_document("partner.documento_socio").alias("document"), F.col(LOAD_TIME).alias("at"))
        first_seen = partners.where("cnpj IS NOT NULL AND document IS NOT NULL").groupBy("cnpj", "document").agg(F.min("at").alias("at"))
        known = self._documents(spark, before=batch_id).select("cnpj", "document")
        first_seen.join(known, ["cnpj", "document"], "left_anti").write.mode("overwrite").parquet(f"{self.root}/documents/part={batch_id}")
        for row in batch.groupBy("kind").agg(F.max(F.unix_micros(LOAD_TIME)).alias("newest")).collect():
            progress[row["kind"]] = max(progress[row["kind"]], row["newest"])
        # The newest run of either kind may still be on its way.
        complete = max(min(progress["companies"], progress["partners"]) - 1, progress["judged"])
        self._judge(spark, progress["judged"], complete)
        S.write_marker(spark, self._marker(batch_id), json.dumps(progress | {"judged": complete}))

    def finish(self, spark: SparkSession) -> DataFrame:
        """Judge the newest run too, once all its rows have arrived; returns all alerts."""
        batches = [int(name[6:-5]) for name, _ in S.list_children(spark, f"{self.root}/_batches") if name.startswith("batch=") and name.endswith(".json")]
        progress = self._progress(spark, max(batches, default=-1))
        self._judge(spark, progress["judged"], max(progress["companies"], progress["partners"]))
        return self.alerts(spark)

    def _judge(self, spark, judged: int, complete: int) -> None:
        """Write the alerts of the runs after ``judged`` up to ``complete``."""
        if complete <= judged:
            return
        sizes, documents = self._sizes(spark), self._documents(spark)
        none = F.lit(None).cast(sizes.schema["size"].dataType)
        arrivals = documents.groupBy("cnpj", "at").agg(F.count(F.lit(1)).alias("arrived")).select("cnpj", "at", none.alias("size"), "arrived")
        events = sizes.select("cnpj", "at", "size", F.lit(0).cast("bigint").alias("arrived")).union(arrivals).where(F.unix_micros("at") <= complete)
        touched = events.where(F.unix_micros("at") > judged).select("cnpj").distinct()
        # Parts from this run on are written anew if a stopped batch is replayed.
        told = self._part(spark, "alerts", ALERT_SCHEMA, before=judged + 1).select("cnpj")
        runs = events.join(touched, "cnpj", "left_semi").join(told, "cnpj", "left_anti").groupBy("cnpj", "at").agg(F.max("size").alias("size"), F.sum("arrived").alias("arrived"))
        so_far = Window.partitionBy("cnpj").orderBy("at")
        states = runs.select("cnpj", "at", F.max("size").over(so_far).alias("size"), F.sum("arrived").over(so_far).alias("qtde_socios"))
        targets = states.where(C.is_target("size.code", "qtde_socios")).groupBy("cnpj").agg(F.min(F.struct("at", "qtde_socios")).alias("first"))
        targets.select("cnpj", F.col("first.at").alias("alerted_at"), "first.qtde_socios").write.mode("overwrite").parquet(f"{self.root}/alerts/part={complete}")


def start_watch(stream: DataFrame, watcher: TargetWatcher, checkpoint: str, available_now: bool = True):
    """Start the stream that gives alerts while rows of :func:`quadro.streaming.gold.tagged_union` arrive."""
    writer = stream.writeStream.foreachBatch(watcher).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def target_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company that some load run made a target, with the first such run and its partner count then."""
    run = S.new_run_dir(spark, "target-alerts")
    watcher = TargetWatcher(f"{run}/alerts")
    stream = tagged_union(*(raw_stream(spark, *input_files(spark, data_dir, name)) for name in ("companies_raw", "partners_raw")))
    query = start_watch(stream, watcher, f"{run}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return watcher.finish(spark)
