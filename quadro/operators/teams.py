"""Groups of people who run several companies together.

A team is what the boards of two or more companies have in common.  So all teams
are found by intersecting boards, and then what that gave with further boards,
until nothing new turns up.

Two sets that share two people share one who is not the most common person of
either.  Pairs are therefore sought without each set's most common person, which
spares those who sit on very many boards.  A set only meets boards of at least
its own size: taking a team's boards from the smallest up reaches every team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_sets(members: DataFrame) -> DataFrame:
    """Distinct sets of two or more people, each with an id made from its members and its size."""
    sets = members.where(F.size("members") > 1).select("members").distinct()
    return sets.select(F.sha2(F.to_json("members"), 256).alias("team"), F.size("members").alias("size"), "members")


def _people_of(sets: DataFrame) -> DataFrame:
    """One row per member; ``common`` marks the set's most common person."""
    rows = sets.select("team", "size", F.posexplode("members").alias("place", "member"))
    return rows.select("team", "size", "member", (F.col("place") == F.col("size") - 1).alias("common"))


def common_teams(spark: SparkSession, people: DataFrame, work: str) -> DataFrame:
    """All teams behind the distinct rows ``people(person, cnpj)``.

    Returns ``members`` and ``companies``, both ascending, and their numbers:
    every set of two or more people with two or more companies in common to
    which nobody can be added without losing one of these.  Intermediate tables
    go to the folder ``work``.
    """

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    people = stored(people, "people")
    # People are ordered by how many companies they have, so the last of a set is its most common one.
    often = people.groupBy("person").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    seats = stored(people.join(often, "person").select("cnpj", F.struct("n", "person").alias("member")), "seats")
    boards = stored(_as_sets(seats.groupBy("cnpj").agg(F.sort_array(F.collect_list("member")).alias("members"))), "sets/step=0")
    board_people = stored(_people_of(boards).withColumnsRenamed({"team": "board", "size": "board_size"}), "boards")
    newest, step = boards, 0
    while not newest.isEmpty():
        step += 1
        own = _people_of(newest)
        keys = board_people.where("NOT common").drop("common")
        pairs = own.where("NOT common").join(keys, "member").where("board_size >= size AND board <> team").select("team", "board").distinct()
        shared = pairs.join(own, "team").join(board_people.select("board", "member"), ["board", "member"])
        met = shared.groupBy("team", "board", "size").agg(F.sort_array(F.collect_list("member")).alias("members")).where(F.size("members") < F.col("size"))
        known = spark.read.parquet(*(f"{work}/sets/step={k}" for k in range(step)))
        newest = stored(_as_sets(met).join(known.select("team"), "team", "left_anti"), f"sets/step={step}")
    teams = spark.read.parquet(*(f"{work}/sets/step={k}" for k in range(step + 1)))
    # A team's companies are among those of its rarest member.
    likely = teams.select("team", F.col("members")[0].alias("member")).join(seats, "member").select("team", "cnpj")
    held = likely.join(_people_of(teams), "team").join(seats, ["cnpj", "member"], "left_semi")
    whole = held.groupBy("team", "cnpj", "size").count().where("count = size")
    companies = whole.groupBy("team").agg(F.sort_array(F.collect_list("cnpj")).alias("companies")).where(F.size("companies") > 1)
    return teams.join(companies, "team").select(
        F.sort_array(F.col("members.person")).alias("members"),
        "companies",
        F.size("members").cast("long").alias("n_members"),
        F.size("companies").cast("long").alias("n_companies"),
    )
