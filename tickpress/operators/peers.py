"""Analyze which companies are mentioned together in the news."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickpress.operators.articles import deduplicate_by_article_id
from tickpress.operators.components import connected_components
from tickpress.operators.shaping import join_summary
from tickpress.session import materialize


def shared_articles(tagged: DataFrame, *measures: str) -> DataFrame:
    """For each pair of aliases, count the articles that mention both and sum each measure over them.

    Pairs appear in both orders, and an alias paired with itself gives its total article count. To
    avoid a self-join, articles are grouped by their set of aliases and each set is exploded into
    pairs. Partial aggregation within each task then limits what it shuffles to the size of the result.
    """
    measure_sums = [F.sum(measure).alias(measure) for measure in measures]
    alias_sets = (
        deduplicate_by_article_id(tagged, "mentioned", *measures)
        .groupBy("mentioned")
        .agg(F.count("*").alias("size"), *measure_sums)
    )
    ordered_pairs = (
        alias_sets.select("*", F.posexplode("mentioned").alias("place", "first"))
        .withColumn(
            "second",
            F.explode(
                F.slice("mentioned", F.col("place") + 1, F.array_size("mentioned"))
            ),
        )
        .groupBy("first", "second")
        .agg(F.sum("size").alias("shared_count"), *measure_sums)
    )
    symmetric_pairs = ordered_pairs.withColumn(
        "alias_a", F.explode(F.array_distinct(F.array("first", "second")))
    )
    other_alias = F.when(F.col("alias_a") == F.col("first"), F.col("second")).otherwise(
        F.col("first")
    )
    return symmetric_pairs.select(
        "alias_a", other_alias.alias("alias_b"), "shared_count", *measures
    )


def add_overlap_ratio(pair_counts: DataFrame) -> DataFrame:
    """Add `overlap`, the Jaccard similarity of the two aliases' article sets, and drop self-pairs."""
    article_count = F.max(
        F.when(F.col("alias_a") == F.col("alias_b"), F.col("shared_count"))
    )
    union_count = (
        article_count.over(Window.partitionBy("alias_a"))
        + article_count.over(Window.partitionBy("alias_b"))
        - F.col("shared_count")
    )
    return pair_counts.withColumn(
        "overlap", F.col("shared_count") / union_count
    ).filter(F.col("alias_a") != F.col("alias_b"))


def compute_co_mentions(scored: DataFrame) -> DataFrame:
    """Return the shared article count, overlap and mean sentiment of each pair of co-mentioned aliases."""
    pairs = add_overlap_ratio(shared_articles(scored, "sentiment")).filter(
        F.col("alias_a") < F.col("alias_b")
    )
    mean_sentiment = (F.col("sentiment") / F.col("shared_count")).alias(
        "mean_sentiment"
    )
    return pairs.select("alias_a", "alias_b", "shared_count", "overlap", mean_sentiment)


def add_shared_article_counts(
    pairs: DataFrame, tagged: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Add the number of articles that mention both tickers of each (`company_a`, `company_b`) pair."""
    pair_counts = shared_articles(tagged)
    for side in "ab":
        tickers = aliases.withColumnsRenamed(
            {"company_alias": f"alias_{side}", "ticker": f"company_{side}"}
        )
        pair_counts = pair_counts.join(tickers, f"alias_{side}")
    ticker_pair_counts = pair_counts.select(
        "company_a", "company_b", F.col("shared_count").alias("shared_articles")
    )
    return pairs.join(ticker_pair_counts, ["company_a", "company_b"], "left").fillna(
        0, ["shared_articles"]
    )


def build_news_groups(tagged: DataFrame, patterns: DataFrame) -> DataFrame:
    """Link each alias to its nearest neighbor by overlap, and label each connected component with its smallest alias."""
    pairs_by_alias = add_overlap_ratio(shared_articles(tagged)).groupBy(
        F.col("alias_a").alias("company_alias")
    )
    nearest_neighbors = pairs_by_alias.agg(
        F.min_by("alias_b", F.struct(-F.col("overlap"), "alias_b")).alias(
            "closest_alias"
        )
    )
    edges = materialize(
        patterns.select("company_alias").join(
            nearest_neighbors, "company_alias", "left"
        )
    )
    components = connected_components(
        edges.select("company_alias", F.coalesce("closest_alias", "company_alias"))
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_alias"), F.count("*").alias("group_size")
    )
    members = join_summary(
        components.withColumnRenamed("node", "company_alias"), groups, ["component"]
    )
    return edges.join(members, "company_alias").drop("component")
