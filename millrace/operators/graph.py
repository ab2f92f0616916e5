"""Typed, directed context graph of the plant and traversals over it.

Four edge kinds are observed in the stored events::

    sensor    --MONITORS--+
                          +--> machine --BELONGS_TO--> line --BELONGS_TO--> factory
    workorder --AFFECTS---+

Node ids are ``<type>:<natural id>``. An edge's ``valid_from`` is the earliest
event time it was observed, and its id is the MD5 of ``source|relationship|target``,
so rebuilding is idempotent. The graph is an edge list; traversals are joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace import schemas as S
from millrace.functions import edge_id, node_id

MONITORS = "MONITORS"
BELONGS_TO = "BELONGS_TO"
AFFECTS = "AFFECTS"

EDGE_FIELDS = [
    "edge_id",
    "source_node_id",
    "source_node_type",
    "relationship",
    "target_node_id",
    "target_node_type",
    "valid_from",
]


@dataclass(frozen=True)
class EdgeKind:
    """How one kind of event observes one kind of edge."""

    name: str
    source_kind: str
    source_id: str
    relationship: str
    target_kind: str
    target_id: str
    event_source: str
    required: tuple[str, ...]


# The four edge kinds: which event observes them and which ids they need.
EDGE_KINDS = {
    "sensor": EdgeKind("sensor", "sensor", "sensor_id", MONITORS, "machine", "machine_id", S.SIGNAL, ("sensor_id",)),
    "line": EdgeKind("line", "machine", "machine_id", BELONGS_TO, "line", "line_id", S.METADATA, ("line_id",)),
    "factory": EdgeKind(
        "factory", "line", "line_id", BELONGS_TO, "factory", "factory_id", S.METADATA, ("line_id", "factory_id")
    ),
    "work_order": EdgeKind(
        "work_order", "workorder", "work_order_id", AFFECTS, "machine", "machine_id", S.WORK_ORDER, ("work_order_id",)
    ),
}


def _observation(kind: EdgeKind, extra: tuple[str, ...]) -> Column:
    cond = F.col("source") == F.lit(kind.event_source)
    for c in kind.required:
        cond = cond & F.col(c).isNotNull()
    return F.when(
        cond,
        F.struct(
            node_id(kind.source_kind, kind.source_id).alias("source_node_id"),
            F.lit(kind.source_kind).alias("source_node_type"),
            F.lit(kind.relationship).alias("relationship"),
            node_id(kind.target_kind, kind.target_id).alias("target_node_id"),
            F.lit(kind.target_kind).alias("target_node_type"),
            F.col("event_ts").alias("event_ts"),
            *[F.col(c).alias(c) for c in extra],
        ),
    )


def edge_observations(
    events: DataFrame, kinds: list[str] | None = None, extra: tuple[str, ...] = ()
) -> DataFrame:
    """One row per (event, edge kind) observation, from a single scan of the events.

    Each event yields a small array of candidate edges that ``inline`` flattens;
    a union of per-kind filters would scan the events once per kind. ``extra``
    names columns of the observing event to carry along.
    """
    chosen = [EDGE_KINDS[k] for k in (kinds or list(EDGE_KINDS))]
    sources = sorted({k.event_source for k in chosen})
    obs = events.filter(F.col("source").isin(*sources)).select(
        F.inline(F.array(*[_observation(k, extra) for k in chosen]))
    )
    return obs.filter(F.col("source_node_id").isNotNull() & F.col("target_node_id").isNotNull())


_ENDS = ["source_node_id", "source_node_type", "relationship", "target_node_id", "target_node_type"]


def first_sightings(events: DataFrame, *extra: str) -> DataFrame:
    """The earliest observation of each edge for each value of the `extra` columns."""
    return edge_observations(events, extra=extra).groupBy(*_ENDS, *extra).agg(F.min("event_ts").alias("valid_from"))


def collapse_edges(observations: DataFrame, earliest: Column | None = None) -> DataFrame:
    """One row per distinct edge with the earliest observation time, or `earliest`, and its id."""
    grouped = observations.groupBy(*_ENDS).agg((F.min("event_ts") if earliest is None else earliest).alias("valid_from"))
    return grouped.select(
        edge_id("source_node_id", "relationship", "target_node_id").alias("edge_id"),
        *EDGE_FIELDS[1:],
    )


def build_edges(events: DataFrame, kinds: list[str] | None = None) -> DataFrame:
    """The context edges derived from stored events."""
    return collapse_edges(edge_observations(events, kinds))


def graph_as_of(edges: DataFrame, as_of: Column) -> DataFrame:
    """Edges whose validity began at or before ``as_of``."""
    return edges.filter(F.col("valid_from") <= as_of).select(*EDGE_FIELDS)


def machine_context(edges: DataFrame, events: DataFrame, machine_id: str) -> DataFrame:
    """Bag of (item_type, node_id) around one machine.

    Its lines, the factories of those lines (once per path), its sensors, and the
    work orders affecting it once per event that reported them open.
    """
    m = f"machine:{machine_id}"
    e = edges
    lines = e.filter(
        (F.col("source_node_id") == m) & (F.col("relationship") == BELONGS_TO) & (F.col("target_node_type") == "line")
    ).select(F.col("target_node_id").alias("line"))
    factories = (
        lines.join(
            e.filter((F.col("relationship") == BELONGS_TO) & (F.col("target_node_type") == "factory")),
            F.col("line") == F.col("source_node_id"),
        )
        .select(F.lit("factory").alias("item_type"), F.col("target_node_id").alias("node_id"))
    )
    sensors = e.filter((F.col("target_node_id") == m) & (F.col("relationship") == MONITORS)).select(
        F.lit("sensor").alias("item_type"), F.col("source_node_id").alias("node_id")
    )
    affecting = e.filter((F.col("target_node_id") == m) & (F.col("relationship") == AFFECTS)).select(
        F.col("source_node_id").alias("order_node")
    )
    open_reports = events.filter(
        (F.col("source") == S.WORK_ORDER) & (F.col("status") == "open")
    ).select(node_id("workorder", "work_order_id").alias("order_node"))
    orders = affecting.join(open_reports, "order_node").select(
        F.lit("open_work_order").alias("item_type"), F.col("order_node").alias("node_id")
    )
    return (
        lines.select(F.lit("line").alias("item_type"), F.col("line").alias("node_id"))
        .unionByName(factories)
        .unionByName(sensors)
        .unionByName(orders)
    )


def machine_moves(edges: DataFrame) -> DataFrame:
    """Machines attached to more than one line, lines in order of first sight."""
    attached = edges.filter(
        (F.col("relationship") == BELONGS_TO) & (F.col("source_node_type") == "machine")
    )
    ordered = F.array_sort(F.collect_list(F.struct("valid_from", "target_node_id")))
    return (
        attached.groupBy("source_node_id")
        .agg(F.count(F.lit(1)).alias("line_count"), ordered.alias("_lines"))
        .filter(F.col("line_count") > 1)
        .select(
            F.col("source_node_id").alias("machine_node"),
            "line_count",
            F.col("_lines.target_node_id").alias("lines"),
        )
    )


def sensor_conflicts(edges: DataFrame) -> DataFrame:
    """Sensors monitoring two or more distinct machines."""
    mon = edges.filter((F.col("relationship") == MONITORS) & (F.col("source_node_type") == "sensor"))
    return (
        mon.groupBy("source_node_id")
        .agg(
            F.count_distinct("target_node_id").alias("machines"),
            F.array_sort(F.collect_set("target_node_id")).alias("machine_nodes"),
            F.min("valid_from").alias("first_seen"),
        )
        .filter(F.col("machines") >= 2)
        .withColumnRenamed("source_node_id", "sensor_node")
        .select("sensor_node", "machines", "machine_nodes", "first_seen")
    )


def factory_inventory(edges: DataFrame) -> DataFrame:
    """Per factory node: distinct lines, machines and sensors hanging under it."""
    line_fac = edges.filter(
        (F.col("relationship") == BELONGS_TO) & (F.col("target_node_type") == "factory")
    ).select(F.col("target_node_id").alias("factory_node"), F.col("source_node_id").alias("line_node"))
    mach_line = edges.filter(
        (F.col("relationship") == BELONGS_TO) & (F.col("source_node_type") == "machine")
    ).select(F.col("target_node_id").alias("line_node"), F.col("source_node_id").alias("machine_node"))
    sens_mach = edges.filter(F.col("relationship") == MONITORS).select(
        F.col("target_node_id").alias("machine_node"), F.col("source_node_id").alias("sensor_node")
    )
    fac_lines = line_fac.distinct()
    fac_machines = fac_lines.join(mach_line, "line_node").select("factory_node", "machine_node").distinct()
    fac_sensors = fac_machines.join(sens_mach, "machine_node").select("factory_node", "sensor_node").distinct()
    counts = (
        fac_lines.groupBy("factory_node").agg(F.count(F.lit(1)).alias("lines"))
        .join(fac_machines.groupBy("factory_node").agg(F.count(F.lit(1)).alias("machines")), "factory_node", "left")
        .join(fac_sensors.groupBy("factory_node").agg(F.count(F.lit(1)).alias("sensors")), "factory_node", "left")
    )
    return counts.select(
        "factory_node",
        "lines",
        F.coalesce("machines", F.lit(0)).cast("bigint").alias("machines"),
        F.coalesce("sensors", F.lit(0)).cast("bigint").alias("sensors"),
    )


def line_neighbors(edges: DataFrame) -> DataFrame:
    """Unordered pairs of distinct machines that share a line node.

    The output is the pairs themselves, so its size is the sum over lines of
    n*(n-1)/2; the self-join is on the line node.
    """
    ml = (
        edges.filter((F.col("relationship") == BELONGS_TO) & (F.col("source_node_type") == "machine"))
        .select(F.col("target_node_id").alias("line_node"), F.col("source_node_id").alias("machine"))
        .distinct()
    )
    a, b = ml.alias("a"), ml.alias("b")
    return a.join(b, (F.col("a.line_node") == F.col("b.line_node")) & (F.col("a.machine") < F.col("b.machine"))).select(
        F.col("a.line_node").alias("line_node"),
        F.col("a.machine").alias("machine_a"),
        F.col("b.machine").alias("machine_b"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the least node id of its undirected component.

    Min-label propagation over the edge list: each round, every node takes the
    least label among itself and its neighbours, until no label changes; the
    number of rounds is the graph's diameter (a handful of hops in a plant).
    Every round is a join and an aggregate on node id, and lineage is cut with
    ``checkpoint()`` into the session's checkpoint folder.
    """
    from millrace.session import checkpoint_root

    checkpoint_root(edges.sparkSession)
    pairs = edges.select(F.col("source_node_id").alias("a"), F.col("target_node_id").alias("b"))
    links = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = links.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        offered = links.join(labels, links.a == labels.node).select(F.col("b").alias("node"), F.col("label"))
        new = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label")).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").filter(F.col("label") != F.col("old"))
        labels = new
        if changed.isEmpty():
            break
    return labels.select(
        F.col("node").alias("node_id"),
        F.substring_index(F.col("node"), ":", 1).alias("node_type"),
        F.col("label").alias("component"),
    )


def line_validity(edges: DataFrame) -> DataFrame:
    """Each machine-to-line edge with the time it was superseded.

    Edges only record when they were first seen; a machine's line edge is taken
    to hold until the next line edge of the same machine begins (``valid_to``,
    null for the current one). The window runs over one machine's line edges,
    a handful of rows.
    """
    from pyspark.sql import Window

    on_line = edges.filter((F.col("relationship") == BELONGS_TO) & (F.col("source_node_type") == "machine"))
    order = Window.partitionBy("source_node_id").orderBy("valid_from", "target_node_id")
    return on_line.select(
        F.col("source_node_id").alias("machine_node"),
        F.col("target_node_id").alias("line_node"),
        "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"),
    )
