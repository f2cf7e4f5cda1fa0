"""Companies that own each other in a loop.

Two companies are in one loop if each can be reached from the other along
links from company to owner: the loops are the strongly connected parts of
the ownership graph.  They are found in phases.  In each, every company
learns the least company that reaches it and the least that it reaches.  If
both are the same company, it is in that company's loop.  Links between
companies that differ in either can't be part of a loop and are dropped, and
the next phase goes on with what is left.

"Least" follows a random order that changes with each phase, so a phase
settles or cuts off most of the graph, whatever the numbering of companies.
Labels jump: who reaches my label's company reaches me too.  So rounds grow
with the logarithm of a loop's length.  Every round is written to the shared
work folder, which cuts the lineage.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.operators.ownership import _materialize


def _in_random_order(company: str, phase: int):
    return F.struct(F.xxhash64(company, F.lit(phase)).alias("place"), F.col(company).alias("cnpj"))


def _least_reaching(moves: DataFrame, phase: int, work_dir: str) -> DataFrame:
    """Per (side, company) the least company from which ``moves`` lead to it, itself included."""
    ends = moves.select("side", F.col("start").alias("company")).union(moves.select("side", "goal")).distinct()
    labels = _materialize(ends.withColumn("label", _in_random_order("company", phase)), f"{work_dir}/round=0")
    for round_no in count(1):
        known = labels.select("side", F.col("company").alias("start"), F.col("label").alias("offer"))
        offered = moves.join(known, ["side", "start"]).groupBy("side", F.col("goal").alias("company")).agg(F.min("offer").alias("offer"))
        nearer = labels.join(offered, ["side", "company"], "left").withColumn("nearer", F.least("label", "offer"))
        jumps = known.select("side", F.col("start").alias("via"), F.col("offer").alias("jump"))
        jumped = nearer.withColumn("via", F.col("nearer.cnpj")).join(jumps, ["side", "via"])
        least = F.least("nearer", "jump")
        labels = _materialize(jumped.select("side", "company", least.alias("label"), (least != F.col("label")).alias("changed")), f"{work_dir}/round={round_no}")
        if labels.where("changed").isEmpty():
            return labels.select("side", "company", "label")
        labels = labels.drop("changed")


def ownership_loops(spark: SparkSession, edges: DataFrame, work_dir: str) -> DataFrame:
    """One row per company in an ownership loop: ``(cnpj, loop_id, n_companies)``.

    ``edges`` holds ``(cnpj, owner_cnpj)``; repeated edges change nothing.
    ``loop_id`` is the loop's smallest ``cnpj``.  A company that names itself
    as owner is a loop of one, unless it is in a larger one.  Loops that share
    a company are one loop.
    """
    edges = _materialize(edges.select("cnpj", "owner_cnpj").where("cnpj IS NOT NULL AND owner_cnpj IS NOT NULL").distinct(), f"{work_dir}/edges")
    found = edges.where("cnpj = owner_cnpj").select("cnpj", F.col("cnpj").alias("loop"), F.lit(1).alias("rank"))
    links = edges.where("cnpj <> owner_cnpj")
    for phase in count(1):
        held, owners = links.select(F.col("cnpj").alias("owner_cnpj")).distinct(), links.select(F.col("owner_cnpj").alias("cnpj")).distinct()
        on_the_way = links.join(held, "owner_cnpj", "left_semi").join(owners, "cnpj", "left_semi").select("cnpj", "owner_cnpj")
        links = _materialize(on_the_way, f"{work_dir}/links/phase={phase}")
        if links.isEmpty():
            break
        up = links.select(F.lit("above").alias("side"), F.col("cnpj").alias("start"), F.col("owner_cnpj").alias("goal"))
        down = links.select(F.lit("below").alias("side"), F.col("owner_cnpj").alias("start"), F.col("cnpj").alias("goal"))
        labels = _least_reaching(up.union(down), phase, f"{work_dir}/labels-{phase}")
        above = labels.where("side = 'above'").select("company", F.col("label.cnpj").alias("reached_by"))
        below = labels.where("side = 'below'").select("company", F.col("label.cnpj").alias("reaches"))
        places = _materialize(above.join(below, "company"), f"{work_dir}/places/phase={phase}")
        found = found.union(places.where("reached_by = reaches").select("company", "reaches", F.lit(2)))
        open_places = places.where("reached_by <> reaches")
        of_company = open_places.select(F.col("company").alias("cnpj"), "reached_by", "reaches")
        of_owner = open_places.select(F.col("company").alias("owner_cnpj"), "reached_by", "reaches")
        links = links.join(of_company, "cnpj").join(of_owner, ["owner_cnpj", "reached_by", "reaches"]).select("cnpj", "owner_cnpj")
    # A company alone in its part is a loop only if it names itself.
    members = found.groupBy("loop", "cnpj").agg(F.min("rank").alias("rank"))
    loops = members.groupBy("loop").agg(F.min("cnpj").alias("loop_id"), F.count(F.lit(1)).alias("n_companies"), F.min("rank").alias("rank"))
    whole = members.select("loop", "cnpj").join(loops.where("n_companies > 1 OR rank = 1"), "loop")
    return whole.groupBy("cnpj").agg(F.max(F.struct("n_companies", "loop_id")).alias("loop")).select("cnpj", "loop.loop_id", "loop.n_companies")
