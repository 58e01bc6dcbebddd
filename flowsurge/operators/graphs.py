"""Graph algorithms over IPs connected by a shared subnet, ASN or VPN service.

Group members are never joined pairwise. Each is connected to the group or to one representative
member, so the edge count stays linear even for groups with millions of IPs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsurge.functions.addresses import is_dotted, is_ipv4, subnet_of
from flowsurge.operators.joins import with_exists_flag
from flowsurge.operators.salting import with_salt, totals_per_salt, with_group_totals
from flowsurge.session import materialise

# Iterations between checkpoints. Truncating the lineage keeps query planning and recovery fast.
CHECKPOINT_INTERVAL = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column ``edges`` to its ``root``, its component's smallest node.

    Root nodes have no row of their own. Uses the alternating star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): long chains converge in a logarithmic
    number of iterations in practice, and the edge count never grows.
    """
    current_edges = materialise(_orient_edges(edges))
    while not _is_star_forest(current_edges):
        current_edges = materialise(_small_star(_large_star(current_edges)))
    return current_edges.toDF("node", "root")


def find_restream_rings(listed: DataFrame, vpn_ips: DataFrame) -> DataFrame:
    """Return each valid listed IPv4 address with its ``ring`` and ``ring_size``.

    A ring is a connected component, identified by its smallest member. Two IPs are connected if
    they are listed for the same kick-off and share a /24 or a VPN service.
    """
    listings = materialise(
        listed.filter(is_ipv4(F.col("ip"))).select("ko_timestamp", "ip")
    )
    vpn_services = (
        vpn_ips.filter("is_vpn_datacenter")
        .select("ip", F.concat(F.lit("vpn "), "vpn_service_name").alias("shared"))
        .dropna()
        .distinct()
    )
    members = listings.withColumn("shared", _subnet_key()).unionByName(
        listings.join(vpn_services, "ip")
    )
    edges = with_group_totals(
        members, ["ko_timestamp", "shared"], "ip", F.min, hub="ip"
    )
    roots = connected_components(edges.select("ip", "hub")).toDF("ip", "root")
    rings = (
        listings.select("ip")
        .distinct()
        .join(roots, "ip", "left")
        .select("ip", F.coalesce("root", "ip").alias("ring"))
    )
    rings_with_size = with_group_totals(
        rings, ["ring"], "ip", F.sum, ring_size=F.lit(1)
    )
    return rings_with_size.select("ip", "ring", "ring_size")


def propagate_suspicion_scores(
    flows: DataFrame,
    listed: DataFrame,
    num_iterations: int = 10,
    prior_weight: float = 0.5,
) -> DataFrame:
    """Propagate a ``score`` in [0, 1] from the ``listed`` IPs to every IPv4 source.

    Each iteration assigns every subnet and ASN the mean score of its members. An IP's new score is
    the weighted average of its prior (1 if listed, otherwise 0) and the mean score of its groups.
    """
    nodes = materialise(_build_source_nodes(flows, listed))
    # IPs with the same groups and prior always get the same score, so compute it once per cohort.
    cohorts = materialise(
        nodes.groupBy("listed", "groups")
        .agg(F.count("*").alias("size"))
        .withColumn("cohort", F.monotonically_increasing_id())
    )
    members = with_salt(
        cohorts.withColumn("group", F.explode("groups")).drop("groups"), "cohort"
    )
    prior = F.col("listed").cast("double")
    size = F.col("size")
    mean_group_score = F.avg(F.col("mass") / F.col("weight")).over(
        Window.partitionBy("cohort")
    )
    score = prior_weight * prior + (1 - prior_weight) * mean_group_score

    scored = members.withColumn("score", prior)
    for iteration in range(1, num_iterations + 1):
        group_totals = totals_per_salt(
            scored, ["group"], F.sum, mass=F.col("score") * size, weight=size
        )
        if iteration % CHECKPOINT_INTERVAL == 0:
            group_totals = materialise(group_totals)
        scored = members.join(group_totals, ["group", "salt"]).withColumn(
            "score", score
        )
    scores = scored.groupBy("cohort").agg(F.max("score").alias("score"))
    scored_cohorts = cohorts.join(scores, "cohort")
    return nodes.join(scored_cohorts, ["listed", "groups"]).select(
        "ip", "listed", "score"
    )


def _subnet_key() -> Column:
    return F.concat(F.lit("subnet "), subnet_of(F.col("ip")))


def _build_source_nodes(flows: DataFrame, listed: DataFrame) -> DataFrame:
    """Return each IPv4 source with its ``groups`` (ASNs and subnet) and a ``listed`` flag."""
    ip = F.col("ip")
    asns = F.sort_array(F.collect_list("src_asn")).cast("array<string>")
    return (
        flows.filter(F.col("ipv6_src_addr") == "::")
        .select(F.col("ipv4_src_addr").alias("ip"), "src_asn")
        .filter(is_dotted(ip))
        .distinct()
        .groupBy("ip")
        .agg(F.array_append(asns, _subnet_key()).alias("groups"))
        .transform(with_exists_flag, ip, listed.select("ip"), "listed")
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from their ``high`` node to their ``low`` one; drop duplicates and self-loops."""
    return (
        edges.toDF("a", "b")
        .filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as (``node``, ``other``) rows."""
    neighbour = F.when(F.col("node") == F.col("high"), F.col("low")).otherwise(
        F.col("high")
    )
    endpoints = edges.withColumn("node", F.explode(F.array("high", "low")))
    return endpoints.select("node", neighbour.alias("other"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_totals(
        _symmetrise_edges(edges), ["node"], "other", F.min, least="other"
    )
    larger_neighbours = neighbours.filter(F.col("other") > F.col("node"))
    return _orient_edges(larger_neighbours.select("other", F.least("least", "node")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    smaller_neighbours = with_group_totals(edges, ["high"], "low", F.min, least="low")
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return _orient_edges(smaller_neighbours.select(source_node, "least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("least"))
        .filter((F.col("least") < F.col("node")) & (F.col("degree") > 1))
        .isEmpty()
    )
