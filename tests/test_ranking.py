"""Skew-safe numbering agrees with a brute-force row number when groups span many partitions."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillsight.operators.ranking import number_rows


def test_numbering_across_partitions_matches_row_number(spark):
    rng = random.Random(11)
    # Made-up rows: one hot group with most of the rows, a few small groups, repeated rows,
    # and a null group key.
    rows = [("hot", rng.randint(0, 500), i % 7) for i in range(20000)]
    rows += [(f"g{i % 13}", rng.randint(0, 50), i % 3) for i in range(600)]
    rows += [("hot", 5, 1)] * 30 + [(None, 1, 1), (None, 2, 2)]
    df = spark.createDataFrame(rows, "grp string, score int, tie int")
    keys = ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")
    previous = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        order = [F.col("score").desc(), F.col("tie").asc()]
        numbered = number_rows(df, ["grp"], order)
        sorted_parts = df.orderBy(F.col("grp").asc_nulls_first(), *order).select(
            F.spark_partition_id().alias("p"), "grp"
        )
        spanned = sorted_parts.where("grp = 'hot'").select("p").distinct().count()
        assert spanned > 1, "the hot group must span several sorted partitions"
        def key_of(t):
            return (t[0] is None, t[0] or "", t[1])

        got = sorted(((r.grp, r.position, r.score, r.tie) for r in numbered.collect()), key=lambda t: key_of(t))
        expected_df = df.withColumn(
            "position", F.row_number().over(Window.partitionBy("grp").orderBy(*order))
        )
        expected = sorted(
            ((r.grp, r.position, r.score, r.tie) for r in expected_df.collect()), key=lambda t: key_of(t)
        )
        assert got == expected
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)


def test_components_of_a_long_chain_a_star_and_isolated_vertices(spark):
    from tillsight.operators.identity import connected_components

    # Made-up graph: a 300-vertex path (deep for label propagation), a star, lone vertices.
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(299)]
    star = [("hub", f"s{i}") for i in range(50)]
    edges = spark.createDataFrame(chain + star, "src string, dst string")
    names = {v for e in chain + star for v in e} | {"lone1", "lone2"}
    vertices = spark.createDataFrame([(v,) for v in sorted(names)], "node string")
    labels = {r.node: r.label for r in connected_components(vertices, edges).collect()}
    assert set(labels) == names
    assert len({labels[f"c{i:03d}"] for i in range(300)}) == 1
    assert len({labels["hub"], *[labels[f"s{i}"] for i in range(50)]}) == 1
    groups = {labels["c000"], labels["hub"], labels["lone1"], labels["lone2"]}
    assert len(groups) == 4


def test_components_join_a_long_chain_in_few_rounds(spark, monkeypatch):
    from tillsight.operators import identity

    rounds = []
    hook = identity._hook
    monkeypatch.setattr(identity, "_hook", lambda *a: rounds.append(1) or hook(*a))
    name = lambda c: F.format_string("c%05d", c)
    vertices = spark.range(2000).select(name(F.col("id")).alias("node"))
    edges = spark.range(1999).select(
        name(F.col("id")).alias("src"), name(F.col("id") + 1).alias("dst")
    )
    labels = identity.connected_components(vertices, edges)
    assert labels.select("label").distinct().count() == 1
    assert labels.count() == 2000
    assert len(rounds) < 30


def test_components_of_a_long_chain_move_a_few_times_its_links(spark, monkeypatch):
    from tillsight.operators import identity

    sizes = []
    hook = identity._hook
    monkeypatch.setattr(identity, "_hook", lambda *a: sizes.append(a[0].count()) or hook(*a))
    vertices = spark.range(3000).select(F.col("id").alias("node"))
    edges = spark.range(2999).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    labels = identity.connected_components(vertices, edges)
    assert labels.select("label").distinct().count() == 1
    assert sizes and sum(sizes) < 3 * 3000
