"""Group exact duplicates before near-duplicate search, so each distinct content is searched only once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from walletlens.functions.frames import (
    aggregate,
    add_columns,
    top_n_per_group,
    skew_join_totals,
)
from walletlens.session import materialize


@dataclass(frozen=True)
class Copies:
    """Groups of exact duplicates, keyed by content digest.

    ``members`` has one row per ``id`` with its content ``digest``, which is null if the content cannot match anything.
    ``classes`` has one row per digest with its row count (``copies``) and its smallest id as representative (``node``).
    """

    members: DataFrame
    classes: DataFrame

    @classmethod
    def among(cls, members_df: DataFrame) -> "Copies":
        """Group the members by digest."""
        members_df = materialize(members_df)
        classes_df = aggregate(
            members_df.filter("digest IS NOT NULL"),
            ["digest"],
            node="min(id)",
            copies="count(*)",
        )
        return cls(members_df, materialize(classes_df))

    def representatives(self, contents_df: DataFrame) -> DataFrame:
        """Deduplicate ``contents_df`` by digest, replacing ``id`` and ``digest`` with ``node`` and ``copies``."""
        deduplicated_df = top_n_per_group(
            contents_df.filter("digest IS NOT NULL"), ["digest"], "id"
        )
        return deduplicated_df.join(self.classes, "digest").drop("id", "digest")

    def expand(self, node_results_df: DataFrame) -> DataFrame:
        """Join per-node results back to all members, adding ``component_id`` (the node's ``root``) and ``kept``."""
        classes_df = materialize(self.classes.join(node_results_df, "node", "left"))
        members_df = skew_join_totals(
            self.members, classes_df, ["digest"], "copies", how="left"
        )
        return add_columns(
            members_df,
            component_id="coalesce(root, node, id)",
            kept="id = component_id",
        )
