"""Community detection on a bipartite graph of members and groups, such as authors and articles."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from citelake.functions.numbers import to_fixed_point
from citelake.operators.joins import Lookup, join_lookup, never_broadcast
from citelake.sources.scratch import Snapshot, materialize, self_cleaning

# A row set is small if it is within both this fraction of all memberships and this row limit, which caps broadcast size.
SMALL_UPDATE_FRACTION = 1 / 4
FEW_ROWS = 500_000


@self_cleaning
def communities(memberships: DataFrame) -> DataFrame:
    """Return (member, label) from distinct (group, member) rows; densely connected members share a label.

    Labels propagate through groups, which avoids generating member pairs. Each group proposes its most frequent
    label as a candidate (``offer``), and supports any label by the fraction of its other members who have it. A
    member requests a move (``wish``) to a candidate that has more support than their current label, both before
    and after subtracting the support expected by chance for a label of that size. This stops one label from taking
    over the graph. Ties go to the label of the higher-degree member, which makes the result deterministic.

    Conflicting moves are never applied in the same iteration. Total support therefore increases every iteration,
    which guarantees convergence to a state with no requested moves.

    Iterations with few moves shuffle and write only the affected rows. A member may belong to any number of
    groups, but all members of a group are counted in a single task.
    """
    memberships = materialize(memberships)
    members_by_degree = memberships.groupBy("member").count().orderBy("count", "member")
    member_ids = materialize(
        members_by_degree.select(
            "member", monotonically_increasing_id().alias("number")
        )
    )
    indexed = join_lookup(memberships, never_broadcast(member_ids), "member")
    state = _LabelPropagationState(
        indexed.select(
            "group", col("number").alias("member"), col("number").alias("label")
        )
    )
    while True:
        with Lookup(state.wishes(), "member") as requested_moves:
            if not requested_moves.count:
                labels = state.seats.select(
                    col("member").alias("number"), "label"
                ).distinct()
                return labels.join(never_broadcast(member_ids), "number").select(
                    "member", "label"
                )
            with Lookup(
                _resolve_label_moves(requested_moves.join(state.seats, skewed=True)),
                "member",
                reach=F.sum("reach"),
            ) as updates:
                state.move(updates, updates.metrics["reach"])


class _LabelPropagationState:
    """Labelled memberships (``seats``) and the candidate labels with more support than each member's current one.

    Memberships are stored as a base snapshot plus a small patch that overrides groups changed since the last rebuild.
    """

    def __init__(self, memberships: DataFrame) -> None:
        self._rebuild(memberships)

    def wishes(self) -> DataFrame:
        """Return (member, wish) with the best candidate label for each member who would gain by moving."""
        memberships = self.seats
        candidates = self._options.rows
        join_hint = never_broadcast
        if self._are_few(self._options.count):
            relevant_labels = candidates.select(
                explode(array("label", "offer")).alias("label")
            )
            memberships = memberships.join(
                broadcast(relevant_labels), "label", "left_semi"
            )
            join_hint = broadcast
        volumes = memberships.groupBy("label").count()
        for label_col in ("label", "offer"):
            candidates = join_lookup(
                candidates,
                join_hint(volumes.toDF(label_col, f"{label_col}_volume")),
                label_col,
            )
        degree = col("degree")
        expected_advantage = to_fixed_point(
            degree
            * (col("offer_volume") - col("label_volume") + degree)
            / self._base.count
        )
        improving_moves = candidates.withColumn(
            "gain", col("advantage") - expected_advantage
        ).filter("gain > 0")
        return improving_moves.groupBy("member").agg(
            F.max(struct("gain", "offer"))["offer"].alias("wish")
        )

    def move(self, updates: Lookup, num_affected_rows: int) -> None:
        """Apply label ``updates``. ``num_affected_rows`` is the total size of those members' groups."""
        with self._options, self._patch or nullcontext():
            if self._are_few(
                num_affected_rows + (self._patch.count if self._patch else 0)
            ):
                self._revise(updates)
            else:
                with self._base:
                    self._rebuild(_apply_label_updates(self.seats, updates))

    def _are_few(self, num_rows: int) -> bool:
        return num_rows <= min(self._base.count * SMALL_UPDATE_FRACTION, FEW_ROWS)

    def _rebuild(self, memberships: DataFrame) -> None:
        self._base, self._patch = Snapshot(_with_group_stats(memberships)), None
        self.seats = self._base.rows
        self._options = Snapshot(_options(self.seats))

    def _revise(self, updates: Lookup) -> None:
        affected_rows = updates.join(self._base.rows, "left_semi")
        patch = _with_group_stats(
            _apply_label_updates(
                _join_on_group(self.seats, affected_rows, "left_semi"), updates
            )
        ).withColumn("new", lit(True))
        if self._patch:
            patch = patch.unionByName(
                _join_on_group(self._patch.rows, affected_rows, "left_anti").withColumn(
                    "new", lit(False)
                )
            )
        self._patch = Snapshot(patch)
        patch = self._patch.rows
        self.seats = _join_on_group(self._base.rows, patch, "left_anti").unionByName(
            patch.drop("new")
        )
        affected_members = broadcast(patch.filter("new").select("member"))
        unchanged = self._options.rows.join(affected_members, "member", "left_anti")
        self._options = Snapshot(
            unchanged.unionByName(
                _options(self.seats.join(affected_members, "member", "left_semi"))
            )
        )


def _join_on_group(memberships: DataFrame, small_df: DataFrame, how: str) -> DataFrame:
    groups = broadcast(small_df.select(col("group").alias("listed")))
    return memberships.join(groups, col("group").eqNullSafe(col("listed")), how)


def _apply_label_updates(memberships: DataFrame, updates: Lookup) -> DataFrame:
    joined = updates.join(
        memberships.select("group", "member", "label"), "left", skewed=True
    )
    return joined.select("group", "member", coalesce("wish", "label").alias("label"))


def _with_group_stats(memberships: DataFrame) -> DataFrame:
    """Add the group's ``size``, its most frequent label (``leading``), and the in-group ``count`` of the row's label."""
    group_window = Window.partitionBy("group")
    return (
        memberships.withColumn("size", count("*").over(group_window))
        .withColumn("count", count("*").over(Window.partitionBy("group", "label")))
        .withColumn("leading", F.max(struct("count", "label")).over(group_window))
    )


def _options(memberships: DataFrame) -> DataFrame:
    """Return candidate labels with more support than a member's current one, based only on that member's groups."""
    memberships = memberships.dropna(subset="group")
    edge_weight = to_fixed_point(1 / greatest(col("size") - 1, lit(1)))
    candidates = memberships.withColumn("offer", col("leading.label")).filter(
        "offer != label"
    )
    candidate_support = candidates.groupBy("member", "offer").agg(
        F.sum(edge_weight * col("leading.count")).alias("backing")
    )
    current_support = memberships.groupBy("member", "label").agg(
        F.sum(edge_weight * (col("count") - 1)).alias("own"), count("*").alias("degree")
    )
    scored = join_lookup(candidate_support, never_broadcast(current_support), "member")
    advantage = (col("backing") - col("own")).alias("advantage")
    return scored.select("member", "label", "degree", "offer", advantage).filter(
        "advantage > 0"
    )


def _resolve_label_moves(requested_moves: DataFrame) -> DataFrame:
    """Return (member, wish, reach), with a null wish for deferred moves. ``reach`` sums to their groups' total size.

    If some members would adopt a group's leading label while others leave it, moves to the lower label are deferred.
    """
    group_window = Window.partitionBy("group")
    leading_label = col("leading.label")
    is_joining = col("wish") == leading_label
    is_leaving = col("label") == leading_label
    flagged_moves = requested_moves.select(
        "*",
        bool_or(is_joining & col("group").isNotNull())
        .over(group_window)
        .alias("joined"),
        bool_or(is_leaving & (col("wish") > leading_label))
        .over(group_window)
        .alias("outbid"),
        F.min("member").over(group_window).alias("first"),
    )
    is_deferred = col("joined") & when(col("outbid"), is_joining).otherwise(is_leaving)
    return flagged_moves.groupBy("member").agg(
        when(~bool_or(is_deferred), F.max("wish")).alias("wish"),
        F.sum(when(col("member") == col("first"), col("size"))).alias("reach"),
    )
